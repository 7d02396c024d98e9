"""Recoverable file commits: write to a staging directory, then move the files into place."""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from harvestry.storage.location import Location


class Journal:
    """A write-ahead journal for one table in a warehouse directory.

    A transaction is marked pending once all its files are staged. A failure before that leaves the
    table unchanged; after that, ``finish`` completes the commit. Replaced files are backed up under
    ``_replaced`` unless this journal instance wrote them, as with streaming micro-batches.
    """

    def __init__(self, root: Location, table: str):
        self._root = root
        self._folder = root / "_journal" / table
        self._replaced = root / "_replaced" / table
        self._pending = self._folder / "pending"
        self._written: dict[str, tuple] = {}

    @contextmanager
    def change(
        self, subdir: str = ".", outgoing: Sequence[str] = ()
    ) -> Iterator[Location]:
        """Yield a staging directory, then commit its entries to ``subdir`` under the root.

        Existing entries with the same names are replaced, and those in ``outgoing`` are removed.
        """
        self.finish()
        target_dir = self._root / subdir
        with self._folder.working_folder() as txn_dir:
            yield txn_dir / "new"
            staged_names = (txn_dir / "new").names()
            replaced_names = sorted(
                {*staged_names, *outgoing}.intersection(target_dir.names())
            )
            owned_names = [
                name for name in replaced_names if self._wrote(target_dir / name)
            ]
            manifest = {
                "inside": subdir,
                "displaced": replaced_names,
                "own": owned_names,
            }
            (txn_dir / "plan").write_text(json.dumps(manifest))
            self._pending.write_text(txn_dir.name)
            self.finish()
        self._written |= {
            (target_dir / name).path: (target_dir / name).stamp()
            for name in staged_names
        }

    def finish(self) -> None:
        """Commit the pending transaction, if any. Safe to retry if interrupted."""
        txn_id = self._pending.read_text()
        txn_dir = self._folder / txn_id
        if not txn_id or not (
            manifest := json.loads((txn_dir / "plan").read_text() or "{}")
        ):
            return
        target_dir = self._root / manifest["inside"]
        for replaced_name in manifest["displaced"]:
            backup_dir = (
                txn_dir / "old"
                if replaced_name in manifest["own"]
                else self._replaced / txn_id
            )
            if not (backup_dir / replaced_name).exists():
                (target_dir / replaced_name).move_to(backup_dir / replaced_name)
        for staged_name in (txn_dir / "new").names():
            (txn_dir / "new" / staged_name).move_to(target_dir / staged_name)
        self._pending.write_text("")

    def _wrote(self, location: Location) -> bool:
        return (
            location.path in self._written
            and self._written[location.path] == location.stamp()
        )
