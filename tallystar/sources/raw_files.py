"""List and read files inside a Spark task.

Spark's file sources are unsuitable for a drop folder: they ignore names starting with ``.`` or
``_``, skip empty files, and load a whole file into a single value.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyarrow import fs

ENTRIES_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "modified_at": pa.timestamp("us"),
        "size_bytes": pa.int64(),
        "is_folder": pa.bool_(),
    }
)

_ENTRIES_PER_BATCH = 10_000
_BLOCK_BYTES = 2**20


@dataclass(frozen=True)
class StoredFile:
    """A file that is streamed in chunks. Each read starts from the beginning."""

    system: fs.FileSystem
    path: str

    def chunks(self, size: int) -> Iterator[bytes]:
        with self.system.open_input_stream(self.path, compression=None) as stream:
            while chunk := stream.read(size):
                yield chunk

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for chunk in self.chunks(_BLOCK_BYTES):
            digest.update(chunk)
        return digest.hexdigest()


class FolderClient:
    """Accesses folders by URI, caching one file system connection per folder."""

    def __init__(self):
        self._opened: dict[str, fs.FileSystem] = {}

    def file(self, folder: str, path: str) -> StoredFile:
        return StoredFile(self._system(folder), path)

    def entries(self, folder: str, subfolder: str) -> Iterator[pa.RecordBatch]:
        """List the direct children of ``subfolder``, with paths relative to ``folder``."""
        file_infos = self._system(folder).get_file_info(fs.FileSelector(subfolder))
        for batch in batched(file_infos, _ENTRIES_PER_BATCH):
            rows = [
                (i.path, (i.mtime_ns or 0) // 1000, i.size, _is_folder(i))
                for i in batch
            ]
            yield pa.record_batch(list(zip(*rows)), schema=ENTRIES_SCHEMA)

    def _system(self, folder: str) -> fs.FileSystem:
        if folder not in self._opened:
            filesystem, root = fs.FileSystem.from_uri(folder.replace("s3a://", "s3://"))
            self._opened[folder] = fs.SubTreeFileSystem(root, filesystem)
        return self._opened[folder]


def _is_folder(info: fs.FileInfo) -> bool:
    return info.type == fs.FileType.Directory
