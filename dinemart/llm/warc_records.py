"""The framing of WARC records (ISO 28500), and the files that tasks stream them from and to."""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import NativeFile
from pyarrow.fs import FileSystem

RECORD_END = b"\r\n\r\n"

# A header is held in memory. One that has not ended after this many bytes is reported as damage.
MAX_HEADER_BYTES = 16 << 20

_BLANK_LINES = (b"\r\n", b"\n")
_READ_CHUNK_BYTES = 1 << 20


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """A whole record. Fields whose value is None are left out."""
    fields = {**fields, "Content-Length": len(block)}
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + RECORD_END


def read_header(stream: BinaryIO) -> tuple[bytes, dict[str, str]] | None:
    """The next record's header as it is written, and its fields by lower-case name; None at the end."""
    while (line := stream.readline(_READ_CHUNK_BYTES)) in _BLANK_LINES:
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"expected a record, found {line[:40]!r}")
    lines = [line]
    fields = {}
    name = None
    room = MAX_HEADER_BYTES - len(line)
    while (line := stream.readline(room)) not in _BLANK_LINES:
        if not room:
            raise ValueError(
                f"a record's header has not ended after {MAX_HEADER_BYTES} bytes"
            )
        if not line:
            raise ValueError("the file ends inside a record's header")
        room -= len(line)
        lines.append(line)
        text = line.decode(errors="replace")
        if name and text[0] in " \t":
            fields[name] += f" {text.strip()}"
        else:
            name, _, value = (part.strip() for part in text.partition(":"))
            fields[name := name.lower()] = value
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("a record does not state its length")
    return b"".join([*lines, line]), fields


def read_block(stream: BinaryIO, fields: Mapping[str, str]) -> Iterator[bytes]:
    """The block that follows a header, in pieces, so that a record may be larger than memory."""
    missing = int(fields["content-length"])
    while missing:
        piece = stream.read(min(missing, _READ_CHUNK_BYTES))
        if not piece:
            raise ValueError("the file ends inside a record")
        missing -= len(piece)
        yield piece


def decode_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """A record's fields and its payload, which is the block without an HTTP header."""
    stream = io.BytesIO(record)
    _, fields = read_header(stream)
    block = b"".join(read_block(stream, fields))
    is_http = fields.get("content-type", "").startswith("application/http")
    return fields, block.partition(b"\r\n\r\n")[2] if is_http else block


def open_file(location: str) -> NativeFile:
    """Open a file for reading, by its full location as Hadoop spells it."""
    file_system, path = _resolve_filesystem(location)
    return file_system.open_input_file(path)


@contextmanager
def new_file(location: str) -> Iterator[NativeFile]:
    """Write a file that appears only once it is complete.

    Until then it has a hidden name of its own, so a task that is lost or run twice spoils nothing.
    """
    file_system, path = _resolve_filesystem(location)
    unfinished = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        unfinished, compression=None, buffer_size=_READ_CHUNK_BYTES
    ) as stream:
        yield stream
    file_system.move(unfinished, path)


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        quote(location.replace("s3a://", "s3://", 1), safe=":/@")
    )
