"""Stage a set of CSV files and publish them under fixed names once all are written."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from castmart.runtime.folders import Folder, ManagedFolder
from castmart.sources.csv_files import write_csv, write_concatenated_csv

_STAGING = "_staging"
_RENAME_MANIFEST = "_moves.json"
_PART_FILE_GLOB = "part-*"


class Release:
    """Writes files to a staging folder, then renames them over the published files.

    A failure during staging leaves the previous release intact. All renames are recorded in a
    manifest up front, so if publishing is interrupted, the next release completes them first.
    """

    def __init__(self, folder: Folder):
        self.folder, staging = folder, folder / _STAGING
        self._staging = staging if staging.exists() else ManagedFolder.claim(staging)
        self._moves: dict[str, str] = {}
        self._finish_moves()

    def add_file(
        self, name: str, df: DataFrame, order: Sequence[Column | str] = ()
    ) -> int:
        """Stage a small table as a single CSV file and return its row count."""
        n_rows = write_csv(
            df, (self._staging / name).path, single_file=True, order=order
        )
        (part,) = (self._staging / name).children(_PART_FILE_GLOB)
        self._moves[f"{name}/{part}"] = name
        return n_rows

    def add_parts(
        self,
        name: str,
        df: DataFrame,
        single_file: bool,
        order: Sequence[Column | str] = (),
    ) -> int:
        """Stage a table as a folder of numbered part files, each with a header.

        Published files are never deleted. Stale part files are replaced with header-only
        files instead.
        """
        staged = self._staging / name
        published = self.folder / name
        published.ensure_replaceable()
        if single_file:
            n_rows = write_concatenated_csv(df, staged.path, order)
        else:
            n_rows = write_csv(df, staged.path)
        parts = {
            f"part-{i:05d}.csv": part
            for i, part in enumerate(staged.children(_PART_FILE_GLOB))
        }
        for stale_part in set(published.children(_PART_FILE_GLOB)) - parts.keys():
            staged.write_note(stale_part, ",".join(df.columns) + "\n")
            parts[stale_part] = stale_part
        self._moves |= {
            f"{name}/{part}": f"{name}/{target}" for target, part in parts.items()
        }
        return n_rows

    def publish(self) -> None:
        """Move all staged files to their published paths."""
        self._staging.commit_note(_RENAME_MANIFEST, json.dumps(self._moves))
        self._finish_moves()
        if isinstance(self._staging, ManagedFolder):
            self._staging.remove()

    def _finish_moves(self) -> None:
        if manifest := self._staging.read_note(_RENAME_MANIFEST):
            for source, target in json.loads(manifest).items():
                if (self._staging / source).exists():
                    (self._staging / source).replace(self.folder / target)
            self._staging.write_note(_RENAME_MANIFEST, "")
