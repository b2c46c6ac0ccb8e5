"""Direct file access from Spark tasks via Arrow, which supports fewer filesystems than Spark."""

from __future__ import annotations

from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType

READ_BUFFER_BYTES = 4 << 20


def resolve_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path with a URI scheme to an Arrow filesystem and a path within it."""
    return FileSystem.from_uri(quote(path, safe=":/@"))


def is_reachable(path: str) -> bool:
    """Return whether the file or directory exists and is accessible through Arrow."""
    try:
        fs, fs_path = resolve_path(path)
        return fs.get_file_info(fs_path).type != FileType.NotFound
    except (pa.ArrowException, OSError, ValueError):
        return False


def change_suffix(path: str, old_suffix: str, new_suffix: str) -> None:
    """Change a file's suffix. Idempotent, so a retried task skips files it has already renamed."""
    fs, source = resolve_path(path)
    target = source.removesuffix(old_suffix) + new_suffix
    exists = [
        info.type != FileType.NotFound for info in fs.get_file_info([source, target])
    ]
    if exists != [False, True]:
        fs.move(source, target)


class FileBytes:
    """A view of an open file that supports ``bytes``-style slicing and search, buffering only the last range read."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._size = file.size()
        self._start = 0
        self._held = b""

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, span: slice) -> bytes:
        start, stop, _ = span.indices(self._size)
        if start < self._start or stop > self._start + len(self._held):
            length = min(max(stop - start, READ_BUFFER_BYTES), self._size - start)
            self._start, self._held = start, self._file.read_at(length, start)
        return self._held[start - self._start : stop - self._start]

    def find(self, marker: bytes, start: int) -> int:
        """Return the offset of the first ``marker`` at or after ``start``, or -1 if not found."""
        step = READ_BUFFER_BYTES // 64
        for offset in range(start, self._size, step):
            if (index := self[offset : offset + step + len(marker)].find(marker)) >= 0:
                return offset + index
        return -1
