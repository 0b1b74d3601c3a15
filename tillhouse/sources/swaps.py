"""Crash-safe commit protocol for replacing a table's files.

Spark's overwrite modes delete the files they replace, so a merge that crashes during deletion loses
rows permanently. Here the completed output is first renamed to ``_ready``, along with a manifest of
the paths it replaces. The next writer can replay the remaining moves from that manifest.
"""

import json
import time
import uuid
from collections.abc import Collection

from tillhouse.sources.files import Folder

REPLACED_DIR = "_replaced"
"""Archive directory for replaced files, next to the tables. The library never cleans it up."""

_READY = "_ready"
_NOTE = "_note.json"
_APPENDED = "_appended"
_PATIENCE_SECONDS = 30


def begin_swap(
    table: Folder, temp_dir: Folder, replaced: Collection[str], once: str | None
) -> None:
    """Commit the write in ``temp_dir``. Paths in ``replaced`` are relative to the table root."""
    manifest = {"replaced": sorted(replaced), "keep_in": uuid.uuid4().hex, "once": once}
    temp_dir.write_text(_NOTE, json.dumps(manifest))
    table.publish(temp_dir.full_path(), _READY)


def finish_swap(table: Folder) -> None:
    """Apply the remaining moves of a pending swap. Only the table's writer may call this."""
    if not table.holds(_READY):
        return
    ready_dir = table / _READY
    manifest = json.loads(ready_dir.read_text(_NOTE))
    table_name = table.full_path().rpartition("/")[2]
    archive_dir = table / f"../{REPLACED_DIR}/{table_name}-{manifest['keep_in']}"
    archive_dir.make()
    for path in manifest["replaced"]:
        if not archive_dir.holds(name := path.replace("/", "-")):
            table.move(path, archive_dir, name)

    existing = set(table.names())
    for name in set(ready_dir.names(hidden_too=True)) - {_NOTE, "_SUCCESS"}:
        children = (ready_dir / name).names() if name in existing else None
        for path in (
            [name] if children is None else [f"{name}/{file}" for file in children]
        ):
            ready_dir.move(path, table)
    if manifest["once"]:
        table.touch(f"{_APPENDED}/{manifest['once']}")
    table.move(_READY, archive_dir)


def was_appended(table: Folder, once: str) -> bool:
    return table.holds(f"{_APPENDED}/{once}")


def await_swap(table: Folder) -> None:
    """Wait for any pending swap to finish. Readers must call this to see a consistent table.

    Raises ``TimeoutError`` if the writer appears to have crashed.
    """
    deadline = time.monotonic() + _PATIENCE_SECONDS
    while table.holds(_READY):
        if time.monotonic() > deadline:
            raise TimeoutError(
                f"a write to {table.full_path()} is unfinished; run its job again"
            )
        time.sleep(0.1)
