"""Files of separately compressed members, written and read by tasks in a shared folder.

Such a file is ordinary gzip, and yet one member can be read alone from its offset and length.
"""

from __future__ import annotations

import gzip
import zlib
from urllib.parse import quote
from uuid import uuid4

import xxhash
from pyarrow.fs import FileSystem

_COMPRESSION_LEVEL = 3


class MemberWriter:
    """Writes one file, which gets its final name, a digest of its content, when it is complete.

    A task that is run again thus makes the same file or another one, and never spoils a file whose
    offsets were reported. An unfinished file keeps the ending `.open`.
    """

    def __init__(self, folder: str) -> None:
        self.system, self.folder = _resolve_filesystem(folder)
        self.system.create_dir(self.folder)
        self.unfinished = f"{self.folder}/{uuid4().hex}.open"
        self.stream = self.system.open_output_stream(
            self.unfinished, None, buffer_size=2**20
        )
        self.digest, self.size = xxhash.xxh3_128(), 0

    def add(self, content: bytes) -> tuple[int, int]:
        """Append a member, and return its offset and length."""
        member = gzip.compress(content, _COMPRESSION_LEVEL, mtime=0)
        self.stream.write(member)
        self.digest.update(member)
        self.size += len(member)
        return self.size - len(member), len(member)

    def finish(self, ending: str) -> str:
        """Close the file, and return its name."""
        self.stream.close()
        name = self.digest.hexdigest() + ending
        self.system.move(self.unfinished, f"{self.folder}/{name}")
        return name


class MemberReader:
    """Range reads in a folder's files. It keeps the last file open and the last member at hand."""

    def __init__(self, folder: str) -> None:
        self.system, self.folder = _resolve_filesystem(folder)
        self.file = self.name = self.offset = self.content = None

    def read(self, name: str, offset: int, length: int) -> bytes:
        if name != self.name:
            self.close()
            self.file = self.system.open_input_file(f"{self.folder}/{name}")
        if (name, offset) != (self.name, self.offset):
            self.content = zlib.decompress(
                self.file.read_at(length, offset), 16 + zlib.MAX_WBITS
            )
            self.name, self.offset = name, offset
        return self.content

    def close(self) -> None:
        if self.file:
            self.file.close()


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """From a qualified Hadoop path, which is not percent-encoded and has its own name for S3."""
    return FileSystem.from_uri(quote(folder.replace("s3a://", "s3://", 1), safe=":/@"))
