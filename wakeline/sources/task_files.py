"""Executor-side file I/O: list a directory and read individual blocks of a file.

Tasks use Arrow file systems: a directory mounted on every node, HDFS, S3, GCS or Azure.
"""

import codecs
import os
import re
from collections.abc import Iterator
from itertools import batched, chain
from urllib.parse import quote

from pyarrow import NativeFile
from pyarrow.fs import FileInfo, FileSelector, FileSystem, LocalFileSystem

ENTRIES_PER_PAGE = 10_000

_READ_AHEAD_BYTES = 2**14


def resolve_file_system(folder: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and a path within it."""
    if is_local_path(folder):
        return LocalFileSystem(), folder.removeprefix("file:")
    # Hadoop paths are not percent-encoded, but Arrow expects a URI.
    root = re.match("[^/]*(//[^/]*)?", folder)[0]
    return FileSystem.from_uri(
        re.sub("^s3[an]:", "s3:", root) + quote(folder.removeprefix(root))
    )


def is_local_path(folder: str) -> bool:
    """Return True if a fully qualified Hadoop path is on the local file system."""
    return folder.startswith("file:")


def iter_folder_entries(folder: str) -> Iterator[list[FileInfo]]:
    """Yield the entries of a directory in pages.

    A mounted directory is listed lazily and yields only paths; use ``stat_file`` to get the
    metadata. Other file systems include sizes and modification times in the listing.
    """
    file_system, path = resolve_file_system(folder)
    if not is_local_path(folder):
        entries = file_system.get_file_info(FileSelector(path))
        yield from map(list, batched(entries, ENTRIES_PER_PAGE))
        return
    with os.scandir(os.fsencode(path)) as dir_entries:
        for page in batched(dir_entries, ENTRIES_PER_PAGE):
            yield [FileInfo(entry.path.decode(errors="replace")) for entry in page]


def stat_file(file_system: FileSystem, path: str) -> FileInfo:
    """Return a file's metadata. On error, return it without a size so it fails at read time."""
    try:
        return file_system.get_file_info(path)
    except OSError:
        return FileInfo(path)


def _read_rest_of_line(file: NativeFile) -> bytes:
    chunks = []
    while chunk := file.read(_READ_AHEAD_BYTES):
        data, line_feed, _ = chunk.partition(b"\n")
        chunks.append(data)
        if line_feed:
            break
    return b"".join(chunks)


def block_lines(file: NativeFile, start: int, end: int) -> list[bytes]:
    """Read the lines that begin in the byte range ``[start, end)``. Only LF terminates a line."""
    file.seek(max(start - 1, 0))
    data = file.read(end - file.tell())
    if start:
        data = data.partition(b"\n")[2]
    if not data:
        return []
    data = data[:-1] if data.endswith(b"\n") else data + _read_rest_of_line(file)
    return (data if start else data.removeprefix(codecs.BOM_UTF8)).split(b"\n")


def first_text_line(file: NativeFile) -> tuple[int, bytes] | None:
    """Return the 1-based number and content of the first line that is not all ASCII whitespace."""
    file_size = file.size()
    block_size = _READ_AHEAD_BYTES
    blocks = (
        block_lines(file, start, min(start + block_size, file_size))
        for start in range(0, file_size, block_size)
    )
    numbered_lines = enumerate(chain.from_iterable(blocks), 1)
    return next(
        ((line_no, line) for line_no, line in numbered_lines if line.strip()), None
    )
