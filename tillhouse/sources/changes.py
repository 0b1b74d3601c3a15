"""Partition-level change detection for incrementally updating one table from another."""

import hashlib
import json
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby

from tillhouse.sources.tables import Day, Table


@contextmanager
def catching_up(target: Table, source: Table, job_name: str) -> Iterator[set[Day]]:
    """Yield the source partition dates appended to, rewritten or emptied since the last success.

    Spark never reuses a file name, so a partition's file names reveal whether it has changed.
    Their hashes are checkpointed in ``target`` only if the block succeeds. The next run therefore
    catches up on any failed or skipped runs, regardless of which writer changed the source.
    """
    checkpoint_file = f"_{job_name}.json"
    previous_hashes = json.loads(
        target.folder.holds(checkpoint_file)
        and target.folder.read_text(checkpoint_file)
        or "{}"
    )
    files_by_partition = groupby(
        sorted(source.files_of(source.read())), lambda path: path.partition("/")[0]
    )
    current_hashes = {
        name: hashlib.sha256(" ".join(paths).encode()).hexdigest()
        for name, paths in files_by_partition
    }
    yield {
        source.day_of(name)
        for name, _ in current_hashes.items() ^ previous_hashes.items()
    }
    if current_hashes != previous_hashes:
        target.folder.write_text(checkpoint_file, json.dumps(current_hashes))
