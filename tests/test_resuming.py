"""Test that manifest-based resumes and capped scans keep load cost proportional to batch size."""

import json

import pytest

from tests.support import (
    FailingStore,
    Interrupted,
    body,
    item,
    response,
    collect_sorted,
    collect_stage_metrics,
)
from wildclime import Store, schemas
from wildclime.operators import capping
from wildclime.operators.capping import scan_until_filled
from wildclime.operators.loading import SourceChangedError, append_next_batch
from wildclime.operators.manifest import manifest_table, with_id_ranges
from wildclime.operators.numbering import Numbered, running_total
from wildclime.plans import climate_load, region_store, species_load, weather_load
from wildclime.plans.geography import Geography
from wildclime.schemas import SPECIES_FACTS, YEARLY_ANOMALIES, Table
from wildclime.sources.documents import DocumentFolder
from wildclime.sources.files import FILES

MANIFEST = manifest_table(YEARLY_ANOMALIES)


@pytest.fixture
def parsed(monkeypatch):
    """Record the file ids that each run passes to a parser."""
    file_ids_per_run = []

    def make_spy(parse):
        def spy(files_df):
            file_ids_per_run.append(
                [file_id for (file_id,) in collect_sorted(files_df, "file_id")]
            )
            return parse(files_df)

        return spy

    for name in ("anomaly_entries", "species_entries"):
        monkeypatch.setattr(region_store, name, make_spy(getattr(region_store, name)))
    return file_ids_per_run


@pytest.fixture
def load(store, frame):
    """Return a loader taking one list of years per file; by default it reopens the store."""

    def run_load(*files, cap=None, anomaly="1", target=None):
        texts = [
            json.dumps([["globe", str(year), anomaly] for year in years])
            for years in files
        ]
        target = target or Store(store.spark, store.root)
        result = region_store.load_anomaly_files(
            target, frame(FILES, enumerate(texts, 1)), cap
        )
        return result.first_id, result.last_id

    return run_load


def stored_years(store):
    return [
        year for _, year in collect_sorted(store.read(YEARLY_ANOMALIES), "id", "year")
    ]


def test_rerun_parses_only_new_files(store, load, parsed):
    files = [[2001, 2002], [], ["bad", 2003], [2004]]
    assert [load(*files[:2]), load(*files), load(*files)] == [
        (1, 2),
        (3, 4),
        (None, None),
    ]
    assert parsed == [[1, 2], [3, 4]]
    assert stored_years(store) == [2001, 2002, 2003, 2004]
    ranges_df = with_id_ranges(store.read(MANIFEST)).drop("digest")
    assert collect_sorted(ranges_df) == [
        (1, 2, 1, 2),
        (2, 0, None, None),
        (3, 1, 3, 3),
        (4, 1, 4, 4),
    ]


def test_folder_rerun_does_not_read_processed_files_or_stored_facts(
    spark, store, tmp_path
):
    (folder := tmp_path / "anomalies").mkdir()

    def write_and_load(name, *years):
        (folder / name).write_text(
            json.dumps([["globe", str(year), "1"] for year in years])
        )
        return region_store.load_anomaly_files(
            store, DocumentFolder(spark, str(folder))
        )

    write_and_load("1.json", *[2001] * 50_000)
    for file_id, metric, limit in (
        (2, "inputRecords", 100),
        (3, "inputBytes", 200_000),
    ):
        stage_metrics = collect_stage_metrics(
            spark, lambda: write_and_load(f"{file_id}.json", 2000 + file_id), metric
        )
        assert sum(stage_metrics) < limit
    assert stored_years(store)[-3:] == [2001, 2002, 2003]
    for _ in range(2):
        with pytest.raises(SourceChangedError):
            write_and_load("2.json", 2004, 2002)


def test_capped_rerun_parses_only_files_in_batch(store, load, parsed):
    files = [[2001, 2002], [2003, 2004], [2005, 2006], [2007]]
    assert [load(*files, cap=3) for _ in range(3)] == [(1, 3), (4, 6), (7, 7)]
    assert parsed == [[1, 2, 3, 4], [2, 3], [4]]
    assert stored_years(store) == list(range(2001, 2008))


def test_rerun_allows_revisions_and_appends_but_rejects_position_changes(store, load):
    load([2001], [2002])
    for changed in (
        [[2001, 2009], [2002]],
        [[2001]],
        [[2001]],
        [[2002], [2001]],
        [[2002], [2001]],
    ):
        with pytest.raises(SourceChangedError):
            load(*changed)
    assert load([2001], [2002, 2003], anomaly="2") == (3, 3)
    assert load([2001], [2002, 2003], [2004], anomaly="2") == (4, 4)
    assert collect_sorted(store.read(MANIFEST), "file_id", "facts") == [
        (1, 1),
        (2, 2),
        (3, 1),
    ]


@pytest.mark.parametrize(
    "table, after_writing", [(YEARLY_ANOMALIES, True), (MANIFEST, False)]
)
def test_failure_before_manifest_write_causes_no_loss_or_duplicates(
    store, load, table, after_writing
):
    load([2001])
    with pytest.raises(Interrupted):
        load([2001], [2002], target=FailingStore(store, table, after_writing))
    load([2001], [2002], [2003])
    assert stored_years(store) == [2001, 2002, 2003]


def test_replacing_table_invalidates_manifest(store, load):
    load([2001], [2002])
    store.replace(YEARLY_ANOMALIES, store.read(YEARLY_ANOMALIES).where("id = 2"))
    load([2001], [2002], [2003])
    assert stored_years(store) == [2001, 2002, 2003]


def test_capped_species_runs_skip_processed_files_and_match_single_run(
    store, frame, parsed
):
    documents = [
        {"A": {}, "B": {}},
        {"B": {}, "C": {}},
        {"D": {}, "C": {"Common Name": "last"}},
    ]
    files_df = frame(FILES, enumerate(map(json.dumps, documents), 1))
    for cap in (2, 1, None):
        region_store.load_species_files(store, files_df, cap)
    assert parsed == [[1, 2, 3], [2, 3], [3]]
    facts = collect_sorted(store.read(SPECIES_FACTS), "id", "species", "common_name")
    assert facts == [(1, "A", None), (2, "B", None), (3, "C", "last"), (4, "D", None)]


def test_resuming_unchanged_source_reads_no_stored_rows(spark, store):
    table = Table("numbers", id="bigint", square="bigint")
    source = Numbered(
        spark.range(1, 50_001).selectExpr("id", "id * id AS square"), 1, 50_000
    )
    append_next_batch(store, table, source, 40_000)
    input_records = collect_stage_metrics(
        spark, lambda: append_next_batch(store, table, source, 25), "inputRecords"
    )
    # Spark counts the generated source as input twice: for validation and for batch selection.
    assert sum(input_records) == 2 * 50_000 and store.largest_id(table) == 40_025


def test_running_total_accumulates_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    totals_df = running_total(spark.range(500).repartition(5), ["id"], "id", "total")
    assert collect_sorted(totals_df) == [(n, n * (n + 1) // 2) for n in range(500)]


@pytest.mark.parametrize("largest_limit", [10, 100_000])
def test_scan_size_at_least_doubles_until_cap_is_reached(
    spark, monkeypatch, largest_limit
):
    monkeypatch.setattr(capping, "_LARGEST_LIMIT", largest_limit)
    source_df = spark.range(10_000).selectExpr("id * id * id - 500 AS position", "id")
    sizes = []

    def scan_prefix(prefix_df):
        sizes.append(prefix_df.count())
        return (
            prefix_df is source_df,
            prefix_df.where("id % 30 = 0 AND id < 400").count(),
        )

    assert scan_until_filled(source_df, "position", 4, scan_prefix) is False
    assert sizes == [32, 64, 128]
    assert scan_until_filled(source_df, "position", 20, scan_prefix) is True


@pytest.mark.parametrize("name", ["weather", "species", "climate"])
def test_capped_run_rows_read_is_independent_of_source_size(
    spark, frame, tmp_path, name
):
    def load_twice(size):
        store = Store(spark, str(tmp_path / str(size)))
        locations_df = frame(
            schemas.LOCATIONS, [(n, f"k{n}", f"City {n}") for n in range(size)]
        )
        areas = [("all", kind, ["City 0", "City 1"]) for kind in ("scope", "region")]
        geography = Geography(frame(schemas.AREA_CITIES, areas), locations_df)
        loader, target_table, source_table, make_row, lookups = {
            "weather": (
                weather_load.load_weather,
                schemas.WEATHER,
                schemas.FORECAST_RESPONSES,
                lambda n: response(n, f"k{n}", body(item(1), item(2))),
                locations_df,
            ),
            "species": (
                species_load.load_species,
                schemas.SPECIES,
                schemas.SPECIES_RECORDS,
                lambda n: (n, "", f"name {n // 15}", None, None, "all"),
                geography,
            ),
            "climate": (
                climate_load.load_climate,
                schemas.CLIMATE,
                schemas.ANOMALY_RECORDS,
                lambda n: (n, "all", str(1000 + n), "1"),
                geography,
            ),
        }[name]
        source_df = frame(source_table, [make_row(n) for n in reversed(range(size))])
        rows_read = [
            loader(store, source_df, lookups, cap=3).rows_read for _ in range(2)
        ]
        return rows_read, collect_sorted(store.read(target_table))

    (_, full_scan_rows), small, large = (
        load_twice(40),
        load_twice(200),
        load_twice(2000),
    )
    assert small == large and max(small[0]) < 100 and small[1] == full_scan_rows
