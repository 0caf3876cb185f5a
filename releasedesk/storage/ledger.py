"""Track which of a table's files a job has processed."""

from __future__ import annotations

import json
from dataclasses import dataclass

from releasedesk.storage.folder import Folder

# Maps each file path to its size and modification time.
FileSignatures = dict[str, str]


def get_file_signatures(table_folder: Folder) -> FileSignatures:
    """Return the signatures of a table's data files without reading their contents."""
    files = table_folder.spark.read.format("binaryFile").load(table_folder.path)
    return dict(
        files.selectExpr(
            "path", "length || '@' || unix_millis(modificationTime)"
        ).collect()
    )


@dataclass(frozen=True)
class FileManifest:
    """An incremental manifest. Each entry lists only new or modified files, so write cost scales with the changes."""

    folder: Folder

    def read(self) -> FileSignatures:
        signatures: FileSignatures = {}
        for entry in self._entries():
            signatures |= json.loads(self.folder.read_text(f"entry={entry}"))
        return signatures

    def record(self, signatures: FileSignatures) -> None:
        if signatures:
            self.folder.write_text(
                f"entry={max(self._entries(), default=0) + 1}", json.dumps(signatures)
            )

    def _entries(self) -> list[int]:
        return sorted(map(int, self.folder.partition_values("entry")))
