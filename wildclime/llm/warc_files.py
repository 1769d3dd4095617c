"""Streaming reader and writer for WARC 1.1 (ISO 28500) files."""

import gzip
import io
import uuid
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem

# Maps record columns to WARC header fields. Page-ID is a non-standard extension.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "page_id": "Page-ID",
}
RECORDS = pa.schema(
    dict.fromkeys(FIELDS, pa.string())
    | {"http_head": pa.binary(), "payload": pa.binary()}
)
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = b"\r\n\r\n"
_BATCH_BYTES = 4 << 20


def encode(record: Mapping) -> bytes:
    """Serialize a record to bytes, percent-encoding characters that are unsafe in header lines."""
    block = record["http_head"] + record["payload"]
    fields = {
        field: record[name]
        for name, field in FIELDS.items()
        if record[name] is not None
    }
    if record["record_type"] == "revisit":
        fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
    if record["http_head"]:
        fields["Content-Type"] = "application/http;msgtype=response"
    fields["Content-Length"] = len(block)
    lines = (
        f"{field}: {quote(str(value), punctuation)}" for field, value in fields.items()
    )
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def write_files(records: Iterable[Mapping], prefix_uri: str, file_bytes: int) -> int:
    """Write ``<prefix>-<n>.warc.gz`` files with one gzip member per record; return the file count.

    Each file is written to a temporary path and renamed once complete. A retried task therefore
    overwrites its earlier output, and a lost task leaves at most a hidden file that readers ignore.
    """
    fs, prefix = FileSystem.from_uri(prefix_uri)
    members = (
        gzip.compress(encode(record), compresslevel=3, mtime=0) for record in records
    )
    file_count = 0
    for first_member in members:
        temp_path = f"{prefix.rpartition('/')[0]}/.{uuid.uuid4().hex}.open"
        with fs.open_output_stream(temp_path, compression=None) as stream:
            for member in chain([first_member], members):
                stream.write(member)
                if stream.tell() >= file_bytes:
                    break
        fs.move(temp_path, f"{prefix}-{file_count:05d}.warc.gz")
        file_count += 1
    return file_count


def read_file(uri: str) -> Iterator[pa.RecordBatch]:
    """Yield responses and revisits from a plain or gzipped file in batches of a few megabytes."""
    fs, path = FileSystem.from_uri(uri)
    with io.BufferedReader(fs.open_input_stream(path), 1 << 20) as stream:
        records, buffered_bytes = [], 0
        for fields, block in _parse_records(stream, uri):
            record = {name: fields.get(field.lower()) for name, field in FIELDS.items()}
            if record["record_type"] not in ("response", "revisit"):
                continue
            is_http = fields.get("content-type", "").startswith("application/http")
            head, sep, payload = (
                block.partition(_BLANK_LINE) if is_http else (b"", b"", block)
            )
            records.append(record | {"http_head": head + sep, "payload": payload})
            buffered_bytes += len(block) + sum(map(len, fields.values()))
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records, RECORDS)
                records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, RECORDS)


def _parse_records(
    stream: BinaryIO, uri: str
) -> Iterator[tuple[dict[str, str], bytes]]:
    while version := stream.readline():
        fields, name = {}, ""
        while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
            if line[0] in " \t" and name:
                fields[name] = f"{fields[name]} {line.strip()}".lstrip()
            else:
                name, _, value = line.partition(":")
                fields[name := name.lower()] = value.strip()
        length = fields.get("content-length", "")
        if not version.startswith(b"WARC/") or not length.isdecimal():
            raise ValueError(f"{uri} has a record without a version or a length")
        block = stream.read(int(length))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError(f"{uri} has a record that is cut off")
        yield fields, block
