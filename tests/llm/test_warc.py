"""Test WARC round trips and byte-level format compliance. All pages are synthetic."""

import gzip
import hashlib
import re
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException

from tests.llm.corpus import LONG_TEXT, add_extra_columns
from tests.support import sort_rows, collect_sorted
from wildclime.llm import warc
from wildclime.llm.warc_files import RECORDS, read_file, write_files

PAGES_SCHEMA = "page_id bigint, url string, html string"
NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)
# A payload that looks like the end of one record and the start of the next.
WARC_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 4
EDGE_CASE_PAGES = [
    (9, "http://example.com/9", WARC_LIKE_PAYLOAD),
    (3, "http://example.com/3", WARC_LIKE_PAYLOAD),
    (3, "http://example.com/3", WARC_LIKE_PAYLOAD),
    (None, None, WARC_LIKE_PAYLOAD),
    (4, "http://example.com/4", "x" * 99),
    (5, "http://example.com/5", "x" * 99),
    (6, "http://example.com/6", "é" * 50),
    (-7, "http://example.com/7", "é" * 50),
    (8, "http://example.com/8", None),
    (8, "http://example.com/8", ""),
    (10, "http://example.com/ä b\r\nWARC-Type: revisit", LONG_TEXT * 12),
]


@pytest.fixture(scope="module")
def archive(frame, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archives") / "crawl 1"
    pages = add_extra_columns(
        frame(PAGES_SCHEMA, EDGE_CASE_PAGES).coalesce(2), "payload", "key", "date"
    )
    warc.write_archives(
        warc.pages_to_captures(pages, NOON), str(archive_dir), file_bytes=600
    )
    return archive_dir


def members_of(archive_dir):
    for path in archive_dir.glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            yield decompressor.decompress(remaining)
            remaining = decompressor.unused_data


def test_only_later_duplicates_of_large_payloads_are_revisits(spark, archive):
    resolved = warc.resolve_revisits(warc.read_records(spark, str(archive)))
    revisits = resolved.where("record_type = 'revisit'")
    assert collect_sorted(revisits, "page_id", "original_page_id") == [
        (3, 3),
        (6, -7),
        (9, 3),
        (None, 3),
    ]
    assert collect_sorted(resolved, "page_id", "payload") == sort_rows(
        (page_id, (html or "").encode()) for page_id, _, html in EDGE_CASE_PAGES
    )


def test_every_gzip_member_is_one_well_formed_record(archive):
    records = {}
    for member in members_of(archive):
        header, _, body = member.partition(b"\r\n\r\n")
        version, *lines = header.decode("ascii").split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert version == "WARC/1.1" and fields["WARC-Date"] == "2025-03-01T12:00:00Z"
        assert body[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        assert re.fullmatch(
            r"<urn:uuid:\w{8}(-\w{4}){3}-\w{12}>", fields["WARC-Record-ID"]
        )
        records[fields["WARC-Record-ID"]] = fields, body[:-4].partition(b"\r\n\r\n")[2]
    assert len(records) == len(EDGE_CASE_PAGES)

    for fields, payload in records.values():
        if fields["WARC-Type"] == "revisit":
            assert not payload and fields["WARC-Profile"].endswith(
                "identical-payload-digest"
            )
            original, payload = records[fields["WARC-Refers-To"]]
            assert original["WARC-Target-URI"] == fields["WARC-Refers-To-Target-URI"]
        assert (
            fields["WARC-Payload-Digest"]
            == f"sha256:{hashlib.sha256(payload).hexdigest()}"
        )


def test_deduplicates_payloads_across_crawls(spark, frame, archive, tmp_path):
    later_dir = str(tmp_path / "later")
    merged_dir = str(tmp_path / "merged")
    pages = frame(PAGES_SCHEMA, [(1, "http://example.com", WARC_LIKE_PAYLOAD)])
    warc.write_archives(warc.pages_to_captures(pages), later_dir)
    warc.write_archives(warc.read_captures(spark, str(archive), later_dir), merged_dir)
    records = warc.read_records(spark, merged_dir).collect()
    assert len(records) == len(EDGE_CASE_PAGES) + 1
    assert [
        record.page_id
        for record in records
        if record.payload == WARC_LIKE_PAYLOAD.encode()
    ] == [1]
    old_ids = collect_sorted(warc.read_records(spark, later_dir), "record_id")
    assert all((record.record_id,) not in old_ids for record in records)


def test_empty_input_writes_no_records_and_reused_output_dir_raises(
    spark, frame, tmp_path
):
    captures = warc.pages_to_captures(frame(PAGES_SCHEMA, []))
    assert warc.write_archives(captures, str(tmp_path)) == 0
    assert warc.read_captures(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        warc.write_archives(captures, str(tmp_path))


def test_task_retry_writes_each_record_exactly_once(tmp_path):
    base_record = dict.fromkeys(RECORDS.names) | {
        "record_type": "response",
        "http_head": b"",
    }
    records = [base_record | {"payload": b"%d\r\n\r\n" % i} for i in range(7)]

    def yield_then_fail():
        yield from records[:5]
        raise ConnectionError

    with pytest.raises(ConnectionError):
        write_files(yield_then_fail(), f"{tmp_path.as_uri()}/part", 100)
    write_files(records, f"{tmp_path.as_uri()}/part", 100)
    batches = (
        batch
        for path in sorted(tmp_path.glob("part*"))
        for batch in read_file(str(path))
    )
    assert [record for batch in batches for record in batch.to_pylist()] == records


THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    b"WARC/1.0\r\nwarc-type:revisit\r\nWARC-Target-URI:\r\n http://example.com\r\n"
    b"WARC-Payload-Digest: sha1:ABC\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
)


def test_orphaned_revisit_is_not_treated_as_empty_page(spark, tmp_path):
    (tmp_path / "foreign.warc").write_bytes(THIRD_PARTY_WARC)
    resolved = warc.resolve_revisits(warc.read_records(spark, str(tmp_path)))
    assert collect_sorted(resolved, "url", "payload") == [("http://example.com", None)]
    with pytest.raises(PySparkException, match="no response"):
        warc.read_captures(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    "content", [THIRD_PARTY_WARC[:-3], THIRD_PARTY_WARC[:30], b"not an archive"]
)
def test_corrupt_file_raises(tmp_path, content):
    (tmp_path / "damaged.warc.gz").write_bytes(gzip.compress(content))
    with pytest.raises(ValueError, match="damaged"):
        list(read_file(str(tmp_path / "damaged.warc.gz")))
