"""Tests for reading and writing files. The corrupt file contents are synthetic."""

import csv
import io
import json
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.support import item, march, collect_sorted, run_sql, read_part_files
from wildclime import schemas
from wildclime.operators.loading import RejectedInputError
from wildclime.plans import scraping
from wildclime.plans.categories import count_matrix
from wildclime.queries.regions import category_matrix
from wildclime.sinks import write_counts_csv, write_parquet, write_text_report
from wildclime.sources import snapshots
from wildclime.sources.counts import parse_count_rows, read_exported_counts
from wildclime.sources.files import FILES, read_files
from wildclime.sources.forecasts import parse_cached_forecasts, read_cache_files
from wildclime.vocabulary import ASSESSED_CATEGORIES

HEADER = "Region,Red List Name,Species Count"


def write_files(tmp_path, *contents):
    input_dir = tmp_path / "input"
    input_dir.mkdir()
    for index, content in enumerate(contents):
        (input_dir / f"{index}.json").write_bytes(content)
    return str(input_dir)


def test_read_cache_files_tolerates_missing_directory_and_corrupt_files(
    spark, tmp_path
):
    assert read_cache_files(spark, str(tmp_path / "missing")).isEmpty()
    valid_json = json.dumps({"key_5": [item(1, 21.5)]}).encode()
    files_df = read_cache_files(
        spark, write_files(tmp_path, b"\xff\xfe", valid_json[:-1], valid_json)
    )
    columns = ("file_id", "provider_key", "date", "max_temp", "wind_speed")
    assert collect_sorted(parse_cached_forecasts(files_df), *columns) == [
        (3, "key", march(1), 21.5, None)
    ]


def test_species_snapshots_match_across_layouts(spark, store, tmp_path):
    document = b'{"B": {"Common Name": "x"}, "A": {"Location": "a\\nb"}, "B": {"Common Name": ""}}'
    documents_dir = write_files(tmp_path, document, b"{")
    lines_dir = str(tmp_path / "lines")
    scraping.convert_species_documents(
        store, read_files(spark, documents_dir), lines_dir
    )
    expected = [
        (1, 0, "B", "", None, None, None),
        (1, 1, "A", None, None, None, "a\nb"),
    ]
    assert (
        collect_sorted(
            snapshots.read_species_snapshots(spark, documents_dir, "document")
        )
        == expected
    )
    assert (
        collect_sorted(snapshots.read_species_snapshots(spark, lines_dir, "lines"))
        == expected
    )
    assert collect_sorted(store.read(schemas.REJECTED_SPECIES_FILES)) == [
        (2, "{", "corrupt_file")
    ]


def test_anomaly_snapshots_match_across_layouts(spark, store, tmp_path):
    document = b'[["globe", "2021", "0.5"], ["short"], ["africa", "2019", null]]'
    documents_dir = write_files(tmp_path, b"[[", document)
    lines_dir = str(tmp_path / "lines")
    scraping.convert_anomaly_documents(
        store, read_files(spark, documents_dir), lines_dir
    )
    expected = [(2, 0, "globe", "2021", "0.5"), (2, 1, "africa", "2019", None)]
    assert (
        collect_sorted(
            snapshots.read_anomaly_snapshots(spark, documents_dir, "document")
        )
        == expected
    )
    assert (
        collect_sorted(snapshots.read_anomaly_snapshots(spark, lines_dir, "lines"))
        == expected
    )
    assert collect_sorted(store.read(schemas.REJECTED_ANOMALY_ENTRIES)) == [
        (1, None, "[[", "corrupt_file"),
        (2, 2, '["short"]', "bad_entry"),
    ]


def test_parse_count_rows_reads_csv_writer_output(frame):
    rng = random.Random(1)
    regions = [
        "".join(rng.choices('ab ,"\r\n\\é', k=rng.randint(0, 6))) for _ in range(300)
    ]
    buffer = io.StringIO()
    writer = csv.writer(buffer)
    writer.writerow(["Species Count", "Note, quoted", "Region", "Red List Name"])
    writer.writerows(
        [n, rng.choice(regions), name, "Extinct"] for n, name in enumerate(regions)
    )
    parsed_df = parse_count_rows(frame(FILES, [(1, buffer.getvalue())]))
    assert collect_sorted(parsed_df, "species_count", "region") == list(
        enumerate(regions)
    )


def test_count_matrix_keeps_last_valid_value_per_cell(store, frame):
    files = [
        (
            2,
            '\n"Species Count",Red List Name,Region\n +5 ,Extinct,a\n\n1.5,Extinct,a\n7,Extinct',
        ),
        (1, f'{HEADER}\r\na,Extinct,3\r\n5" Z,Vulnerable,4\r\nb,extinct,n/a\r\n'),
        (3, "Region,Red List Name\r\na,Extinct\r\n"),
        (4, None),
    ]
    assert collect_sorted(count_matrix(store, frame(FILES, files))) == [
        (1, '5" Z', 0, 0, 4, 0, 0, 0, 0),
        (2, "a", 0, 0, 0, 0, 0, 0, 5),
    ]
    assert collect_sorted(store.read(schemas.REJECTED_COUNTS), "file_id", "reason") == [
        (2, "bad_count"),
        (2, "missing_field"),
        (3, "missing_column"),
        (4, "missing_column"),
    ]
    with pytest.raises(RejectedInputError, match="1.5"):
        count_matrix(store, frame(FILES, files), strict=True)


def test_category_matrix_matches_csv_reader_on_sample_files(spark, medium_dir):
    _, files = run_sql(
        medium_dir, "SELECT * FROM landed_files WHERE kind = 'counts' ORDER BY 1"
    )
    cells = {
        (row["Region"], row["Red List Name"]): int(row["Species Count"])
        for *_, content in files
        for row in csv.DictReader(io.StringIO(content or "", newline=""))
        if re.fullmatch(r"\s*[+-]?\d+\s*", row.get("Species Count") or "")
    }
    regions = sorted(
        {region for region, category in cells if category in ASSESSED_CATEGORIES}
    )
    assert collect_sorted(category_matrix(spark, medium_dir)) == [
        (
            row_no,
            region,
            *(cells.get((region, category), 0) for category in ASSESSED_CATEGORIES),
        )
        for row_no, region in enumerate(regions, 1)
    ]


def test_counts_csv_is_overwritten_and_round_trips(spark, frame, tmp_path):
    schema = "region string, red_list_category string, species_count bigint"
    output_dir = str(tmp_path)
    counts = [(' Sea, "outer"', "Extinct ", 2**40)]
    write_counts_csv(frame(schema, [("earlier", "Extinct", 1)]), output_dir)
    write_counts_csv(frame(schema, counts), output_dir)
    assert (
        read_part_files(output_dir)
        == f'{HEADER}\r\n" Sea, ""outer""",Extinct ,{2**40}\r\n'
    )
    assert collect_sorted(read_exported_counts(spark, output_dir)) == counts


def test_does_not_overwrite_directory_with_unrelated_files(spark, tmp_path):
    output_dir = write_files(tmp_path, b"{}")
    with pytest.raises(FileExistsError, match="0.json"):
        write_parquet(spark.range(1), output_dir)


def test_text_report_lines_are_sorted_across_part_files(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(500).repartition(5)
    write_text_report(
        df, str(tmp_path), ["°C", "--"], F.format_string("%-4d", "id"), "id"
    )
    assert len(list(tmp_path.glob("part-*"))) > 1
    assert read_part_files(tmp_path).splitlines() == [
        "°C",
        "--",
        *(f"{n:<4}" for n in range(500)),
    ]
