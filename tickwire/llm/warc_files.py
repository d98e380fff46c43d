"""Read and write ``.warc.zst`` files, following WARC 1.1 and the IIPC Zstandard compression spec.

A file starts with a skippable frame containing the compression dictionary. Each record is
compressed in a separate frame, which allows random access by offset.
"""

import io
import struct
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem

DICTIONARY_FRAME_MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 110 << 10
COMPRESSION_LEVEL = 3

_FRAME_HEADER = struct.Struct("<II")
_BLANK_LINE = b"\r\n\r\n"
_BUFFER_BYTES = 1 << 20


class Record(NamedTuple):
    """A WARC record: header fields (excluding Content-Length) and a content block."""

    fields: Mapping[str, str | None]
    block: bytes

    def to_bytes(self) -> bytes:
        """Serialize the record in WARC format, omitting fields whose value is None."""
        lines = (
            f"{name}: {value}"
            for name, value in self.fields.items()
            if value is not None
        )
        header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(self.block)}"])
        return b"".join([header.encode(), _BLANK_LINE, self.block, _BLANK_LINE])


class ArchiveWriter:
    """Writer for a new archive. Omits the optional dictionary frame if the dictionary is empty."""

    def __init__(self, location: str, dictionary: bytes) -> None:
        file_system, path = _resolve_location(location)
        file_system.create_dir(path.rpartition("/")[0])
        self._stream = file_system.open_output_stream(path, None, _BUFFER_BYTES)
        self._compressor = zstandard.ZstdCompressor(
            COMPRESSION_LEVEL, _load_dictionary(dictionary), write_checksum=True
        )
        self.size = 0
        if dictionary:
            self._append(
                _FRAME_HEADER.pack(DICTIONARY_FRAME_MAGIC, len(dictionary)) + dictionary
            )

    def write(self, record: Record) -> tuple[int, int]:
        """Append a record and return the offset and length of its frame."""
        return self.size, self._append(self._compressor.compress(record.to_bytes()))

    def close(self) -> None:
        """Flush and close the output stream."""
        self._stream.close()

    def _append(self, frame: bytes) -> int:
        self._stream.write(frame)
        self.size += len(frame)
        return len(frame)


def train_dictionary(records: Sequence[Record], size: int = DICTIONARY_BYTES) -> bytes:
    """Train a Zstandard dictionary on the records. Return empty bytes if there are too few."""
    samples = [record.to_bytes() for record in records]
    try:
        return zstandard.train_dictionary(
            size, samples, k=1024, d=8, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def read_records(location: str, offset: int | None = None) -> Iterator[Record]:
    """Yield records from the start of the file, or from the frame at ``offset``.

    Field names are lowercased. A truncated or malformed record raises an error.
    """
    file_system, path = _resolve_location(location)
    with file_system.open_input_file(path) as file:
        decompressor = zstandard.ZstdDecompressor(
            _load_dictionary(_read_dictionary(file))
        )
        if offset is not None:
            file.seek(offset)
        stream = io.BufferedReader(
            decompressor.stream_reader(file, read_across_frames=True)
        )
        while version := stream.readline():
            fields = {}
            while line := stream.readline().rstrip(b"\r\n"):
                name, _, value = line.decode().partition(":")
                fields[name.lower()] = value.strip(" \t")
            block = stream.read(int(fields.pop("content-length", 0)))
            if (
                not version.startswith(b"WARC/")
                or stream.read(len(_BLANK_LINE)) != _BLANK_LINE
            ):
                raise ValueError(f"{location} holds a malformed record")
            yield Record(fields, block)


def _read_dictionary(file: pa.NativeFile) -> bytes:
    """Read the dictionary, decompressing it if needed, and leave the file at the first record."""
    magic, size = _FRAME_HEADER.unpack(
        file.read(_FRAME_HEADER.size).ljust(_FRAME_HEADER.size)
    )
    if magic != DICTIONARY_FRAME_MAGIC:
        file.seek(0)
        return b""
    content = file.read(size)
    return (
        zstandard.decompress(content)
        if content.startswith(zstandard.FRAME_HEADER)
        else content
    )


def _load_dictionary(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def _resolve_location(location: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    scheme, _, rest = location.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )
