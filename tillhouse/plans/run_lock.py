"""A lease-based lock that allows only one run at a time to write to a lakehouse."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from tillhouse.plans.lakehouse import Lakehouse
from tillhouse.sources.files import Folder

LEASE_SECONDS = 300


class RunInProgressError(RuntimeError):
    """Another run is writing to the lakehouse."""


@contextmanager
def exclusive_run(
    lake: Lakehouse, lease_seconds: float = LEASE_SECONDS
) -> Iterator[None]:
    """Lock the bronze, silver and gold layers for the duration of a block. Staging needs no lock.

    Each run writes its marker file before checking for others, so at most one of two concurrent
    runs proceeds, even on storage without atomic create. A heartbeat thread renews the lease;
    a killed run's marker is ignored once its lease expires.
    """
    lock_dir = Folder(lake.spark, f"{lake.root}/_active_runs")
    with lock_dir.temporary_marker() as own_marker:
        expiry_cutoff = lock_dir.modified_at(own_marker) - lease_seconds
        for marker in lock_dir.names():
            if (
                marker != own_marker
                and (lock_dir.modified_at(marker) or expiry_cutoff) > expiry_cutoff
            ):
                raise RunInProgressError(f"run {marker} is active in {lake.root}")

        stop_event = threading.Event()

        def renew_lease() -> None:
            while not stop_event.wait(lease_seconds / 5):
                lock_dir.touch(own_marker)

        heartbeat = threading.Thread(target=renew_lease, daemon=True)
        heartbeat.start()
        try:
            yield
        finally:
            stop_event.set()
            heartbeat.join()
