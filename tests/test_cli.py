"""End-to-end tests that run CLI commands in sequence against persistent stores."""

import json

import pyarrow.parquet as pq
import pytest

from tests.support import (
    to_arrow_table,
    assert_same_rows,
    item,
    march,
    collect_sorted,
    run_sql,
    read_part_files,
    write_tables,
)
from wildclime import schemas
from wildclime.cli import main
from wildclime.queries import reports_sql
from wildclime.schemas import CLIMATE, SPECIES, WEATHER


def run(command, *args, **options):
    flags = (f"--{name.replace('_', '-')}={value}" for name, value in options.items())
    main([command, *args, *flags])


def test_builds_reports_from_raw_inputs_on_normalized_store(spark, small_dir, tmp_path):
    city_dir, region_dir, output_dir = (
        tmp_path / name for name in ("city", "regions", "out")
    )
    run(
        "scrape", data=small_dir, region_store=region_dir, output=tmp_path / "snapshots"
    )
    run("load-regions", snapshots=tmp_path / "snapshots", region_store=region_dir)
    run("load", data=small_dir, store=city_dir)
    run("normalize", store=city_dir)
    run(
        "report",
        data=small_dir,
        store=city_dir,
        region_store=region_dir,
        output=output_dir,
    )

    _, stats = run_sql(small_dir, reports_sql.BOOTSTRAP_LOCATION_STATS)
    lines = [
        line.split("|")
        for line in read_part_files(output_dir / "location_stats_report").splitlines()[
            2:
        ]
    ]
    assert [(int(line[0]), int(line[2])) for line in lines] == sorted(
        (s[0], s[2]) for s in stats
    )
    assert len(read_part_files(output_dir / "latest_weather_report").splitlines()) == 27
    assert not spark.read.parquet(str(output_dir / "location_chart_series")).isEmpty()
    counts = [
        int(row.split(",")[2])
        for row in read_part_files(output_dir / "category_counts").splitlines()[1:]
    ]
    matrix = collect_sorted(spark.read.parquet(str(output_dir / "category_matrix")))
    assert sum(sum(row[2:]) for row in matrix) == sum(counts) > 0


def test_converted_documents_load_in_file_order(spark, odd_dir, tmp_path, store):
    documents = {
        "anomalies/1.json": [["globe", "2021", "1"], ["africa", "2020", "2"]],
        "anomalies/2.json": [["africa", "2020", "3"]],
        "species/1.json": {"A": {"Common Name": "Wren", "Location": "José"}},
    }
    for name, content in documents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(json.dumps(content))
    run(
        "convert",
        snapshots=tmp_path,
        region_store=tmp_path / "regions",
        output=tmp_path / "lines",
    )
    run("load", snapshots=tmp_path / "lines", data=odd_dir, store=store.root)
    assert collect_sorted(
        store.read(CLIMATE).where("region = 'africa'"), "temp_anomaly"
    ) == [(2.0,)]
    assert collect_sorted(store.read(SPECIES)) == [(1, "Wren", None, None, 1)]


def test_streams_append_to_region_store_loaded_from_documents(spark, tmp_path, store):
    documents = {
        "anomalies": [["globe", "2020", "1"]],
        "species": {"A": {"Common Name": "Wren"}},
    }
    listings = [(1, "A", "Lark", None, None, None), (2, "B", "Lynx", None, None, None)]
    stream_inputs = {
        "anomalies": to_arrow_table(
            schemas.ANOMALY_RECORDS, [(1, "africa", "2021", "2")]
        ),
        "species": to_arrow_table(schemas.SPECIES_RECORDS, listings),
    }
    snapshots_dir = tmp_path / "snapshots"
    inbox_dir = tmp_path / "inbox"
    for kind, content in documents.items():
        for directory in (snapshots_dir, inbox_dir):
            (directory / kind).mkdir(parents=True)
        (snapshots_dir / kind / "1.json").write_text(json.dumps(content))
        pq.write_table(stream_inputs[kind], inbox_dir / kind / "1.parquet")
    run(
        "load-regions",
        snapshots=snapshots_dir,
        layout="document",
        region_store=store.root,
    )
    run("stream-regions", inbox=inbox_dir, region_store=store.root)
    assert collect_sorted(store.read(schemas.YEARLY_ANOMALIES)) == [
        (1, 0, 2020, 1.0),
        (2, 1, 2021, 2.0),
    ]
    facts_df = store.read(schemas.SPECIES_FACTS)
    assert collect_sorted(facts_df, "id", "common_name") == [(1, "Wren"), (2, "Lynx")]


def test_compact_skips_missing_tables_and_allows_later_appends(frame, store):
    rows = [(n, f"name {-n}", None, None, 1) for n in range(4)]
    for row in rows[:3]:
        store.append(SPECIES, frame(SPECIES, [row]))
    run("compact", store=store.root)
    assert len(store.read(SPECIES).inputFiles()) == 1
    store.append(SPECIES, frame(SPECIES, rows[3:]))
    assert collect_sorted(store.read(SPECIES)) == rows


def test_stream_files_deduplicates_landed_files_across_runs(tmp_path, store):
    (inbox_dir := tmp_path / "inbox").mkdir()
    for file_id in (1, 2):
        landed_files = [(file_id, "anomalies", '[["globe", "2020", "1"]]')]
        pq.write_table(
            to_arrow_table(schemas.LANDED_FILES, landed_files),
            inbox_dir / f"{file_id}.parquet",
        )
        run("stream-files", inbox=inbox_dir, region_store=store.root)
    assert collect_sorted(store.read(schemas.FILE_LEDGER), "status") == [
        ("loaded",),
        ("repeat",),
    ]
    assert collect_sorted(store.read(schemas.YEARLY_ANOMALIES)) == [(1, 0, 2020, 1.0)]
    assert store.exists(schemas.CATEGORY_LABELS)


def test_repair_partition_merge_and_replay_update_store(frame, tmp_path, store):
    listings = [(1, "A", "Wren", "Stable", None, "Lima")]
    listings.append((2, "B", "Lark", None, None, 'the "capital"'))
    tables = {schemas.SPECIES_RECORDS: listings, schemas.AREA_CITIES: []}
    data_dir = write_tables(tmp_path, {**tables, schemas.LOCATIONS: [(1, "k", "Lima")]})
    (tmp_path / "fixes.csv").write_text(
        'scope,corrected_scope\n"the ""capital""",Lima\n'
    )
    store.append(
        SPECIES,
        frame(SPECIES, [(1, "Lost", None, None, 2), (2, "Wren", None, None, 1)]),
    )
    run("repair", data=data_dir, store=store.root)
    run("partition", store=store.root)
    run("merge", "species", data=data_dir, store=store.root)
    run("replay", data=data_dir, store=store.root, corrections=tmp_path / "fixes.csv")
    expected = [(2, "Wren", "Stable", None, 1), (3, "Lark", None, None, 1)]
    assert collect_sorted(store.read(SPECIES)) == expected


def test_collect_loads_cache_files_without_requests(spark, odd_dir, tmp_path, store):
    (tmp_path / "cache.json").write_text(json.dumps({"k2_5": [item(4, 12.5)]}))
    # This dummy URL is never requested because the request budget is zero.
    url = "https://forecasts.invalid/{provider_key}"
    cache_path = tmp_path / "cache.json"
    run(
        "collect",
        data=odd_dir,
        store=store.root,
        url=url,
        budget=0,
        cache_files=cache_path,
    )
    assert collect_sorted(store.read(WEATHER)) == [(1, 2, march(4), 12.5, 50.0, 0.0)]


def test_query_saves_result_as_parquet(spark, small_dir, tmp_path):
    run("query", "location_stats", data=small_dir, save=tmp_path / "result")
    saved_df = spark.read.parquet(str(tmp_path / "result"))
    assert_same_rows(
        saved_df.collect(), run_sql(small_dir, reports_sql.LOCATION_STATS)[1]
    )


def test_rejects_unknown_query(capsys):
    with pytest.raises(SystemExit):
        run("query", "no_such_query", data="anywhere")
    assert "location_stats" in capsys.readouterr().err
