"""Tests for exactly-once file ingestion using the ledger. The corrupt files are synthetic."""

import json
import os

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    FailingStore,
    Interrupted,
    get_data_file_sizes,
    item,
    collect_sorted,
)
from wildclime import schemas
from wildclime.plans import landing, region_store
from wildclime.plans.landing import DuplicateFileIdError, load_landed_files
from wildclime.schemas import (
    FILE_LEDGER,
    FORECAST_CACHE,
    SPECIES_FACTS,
    YEARLY_ANOMALIES,
)
from wildclime.streaming.loads import ingest_landing_folder

ANOMALIES_JSON = (
    '[["africa", "2021", "1"], ["africa", "?", "1"], ["globe", "2020", "2"]]'
)
FILES = [
    (1, "anomalies", ANOMALIES_JSON),
    (2, "species", '{"B": {}, "A": {}, "B": {"Common Name": "last in its file"}}'),
    (3, "forecast_cache", json.dumps({"k_5": [item(1)], "no array": 1})),
    (4, "species", ANOMALIES_JSON),
    (5, "anomalies", ANOMALIES_JSON),
    (6, "species", '{"B": {"Common Name": "too late"}, "C": {}}'),
    (7, "forecast_cache", '{"k_5": [], "other_5": []}'),
    (8, "species", ANOMALIES_JSON),
    (9, "counts", None),
    (10, "anomalies", '[["africa", "2021", "3"]]'),
]
EXPECTED_LEDGER = [
    (1, "anomalies", "loaded", 2, 1, 2, 2021),
    (2, "species", "loaded", 2, 1, 2, None),
    (3, "forecast_cache", "loaded", 1, None, None, None),
    (4, "species", "corrupt", 0, None, None, None),
    (5, "anomalies", "repeat", 0, None, None, None),
    (6, "species", "loaded", 1, 3, 3, None),
    (7, "forecast_cache", "loaded", 1, None, None, None),
    (8, "species", "corrupt", 0, None, None, None),
    (9, "counts", "ignored", 0, None, None, None),
    (10, "anomalies", "loaded", 1, 3, 3, 2021),
]


@pytest.fixture
def land(store, frame):
    region_store.seed_regions(store)
    return lambda files, target_store=store: load_landed_files(
        target_store, frame(schemas.LANDED_FILES, files)
    )


def assert_all_loaded_once(store):
    assert collect_sorted(store.read(FILE_LEDGER).drop("digest")) == EXPECTED_LEDGER
    expected_anomalies = [(1, 1, 2021, 1.0), (2, 0, 2020, 2.0), (3, 1, 2021, 3.0)]
    assert collect_sorted(store.read(YEARLY_ANOMALIES)) == expected_anomalies
    expected_species = [(1, "B", "last in its file"), (2, "A", None), (3, "C", None)]
    assert (
        collect_sorted(store.read(SPECIES_FACTS), "id", "species", "common_name")
        == expected_species
    )
    cache_entries = collect_sorted(
        store.read(FORECAST_CACHE).selectExpr("cache_key", "size(items)")
    )
    assert cache_entries == [("k_5", 1), ("other_5", 0)]
    rejected = collect_sorted(store.read(schemas.REJECTED_FILES), "file_id", "content")
    assert rejected == [(4, ANOMALIES_JSON), (8, ANOMALIES_JSON)]
    assert collect_sorted(
        store.read(schemas.REJECTED_ANOMALY_ENTRIES), "file_id", "entry_pos"
    ) == [(1, 2)]


def test_processed_files_and_duplicates_of_loaded_files_are_not_parsed(
    store, land, monkeypatch
):
    land(FILES[:4] * 2)
    parse, load = landing._HANDLERS_BY_KIND["anomalies"]

    def parse_expecting_last_file(files_df):
        assert collect_sorted(files_df, "file_id") == [(10,)]
        return parse(files_df)

    monkeypatch.setitem(
        landing._HANDLERS_BY_KIND, "anomalies", (parse_expecting_last_file, load)
    )
    land(FILES)
    file_sizes = get_data_file_sizes(store)
    land(FILES)
    with pytest.raises(DuplicateFileIdError):
        land([(1, "anomalies", "[]"), (11, "species", '{"D": {}}')])
    assert get_data_file_sizes(store) == file_sizes
    assert_all_loaded_once(store)


def test_retry_completes_load_interrupted_between_table_writes(store, land):
    with pytest.raises(Interrupted):
        land(FILES, FailingStore(store, SPECIES_FACTS))
    land(FILES)
    assert_all_loaded_once(store)


def test_file_ids_follow_arrival_order_despite_failure_before_ledger_write(
    store, tmp_path
):
    for file_id, kind, content in FILES:
        path = tmp_path / "landing" / kind / f"scrape {99 - file_id}.json"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(content or "?")
        os.utime(path, (1_000_000_000 + file_id,) * 2)

    def run_ingestion(target_store):
        folder = str(tmp_path / "landing")
        ingest_landing_folder(
            target_store, folder, documents=True, files_per_batch=7
        ).awaitTermination()

    with pytest.raises(StreamingQueryException, match="Interrupted"):
        run_ingestion(FailingStore(store, FILE_LEDGER))
    run_ingestion(store)
    assert_all_loaded_once(store)
    assert collect_sorted(store.read(schemas.FILE_PATHS), "file_id") == [
        (n,) for n in range(1, 11)
    ]


def test_retry_allocates_new_ids_when_another_load_used_its_reserved_ids(
    store, frame, land
):
    with pytest.raises(Interrupted):
        land(FILES[:1], FailingStore(store, YEARLY_ANOMALIES))
    other_records_df = frame(schemas.ANOMALY_RECORDS, [(0, "x", "1999", "0")])
    region_store.load_anomaly_records(store, other_records_df)
    land(FILES[:1])
    assert collect_sorted(store.read(YEARLY_ANOMALIES), "id", "year") == [
        (1, 1999),
        (2, 2021),
        (3, 2020),
    ]
    assert collect_sorted(store.read(FILE_LEDGER), "first_id", "last_id") == [(2, 3)]
