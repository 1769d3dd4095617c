"""Tests for loads: first-write-wins semantics, row limits, reruns, recovery and quarantine."""

import json

import pytest

from tests.support import (
    FailingStore,
    Interrupted,
    body,
    item,
    march,
    response,
    collect_sorted,
)
from wildclime import schemas
from wildclime.operators.loading import SourceChangedError, RejectedInputError
from wildclime.plans import (
    climate_load,
    forecast_cache,
    region_store,
    species_load,
    weather_load,
)
from wildclime.plans.geography import Geography, report_unmatched_cities
from wildclime.plans.normalization import read_flat_species, normalize_species
from wildclime.plans.responses import validate_responses
from wildclime.schemas import (
    CLIMATE,
    FORECAST_RESPONSES,
    SPECIES,
    WEATHER,
    WEATHER_DETAILS,
)
from wildclime.scratch import materialize
from wildclime.sources.files import FILES
from wildclime.sources.forecasts import ForecastDefaults, parse_cached_forecasts
from wildclime.sources.tables import standard_area_cities, standard_locations
from wildclime.vocabulary import CORE_CITIES


@pytest.fixture(scope="module")
def locations(spark):
    keys = {city: f"k{number}" for number, city in enumerate(CORE_CITIES, 1)}
    return materialize(standard_locations(spark, keys).coalesce(1))


@pytest.fixture(scope="module")
def geography(spark, locations):
    return Geography(materialize(standard_area_cities(spark).coalesce(1)), locations)


def make_listing(pos, name, scope, category="Vulnerable"):
    return pos, f"Species {pos}", name, "Stable", category, scope


def test_scopes_resolve_by_city_list_then_by_city_name(frame, geography):
    expected = {
        "Global": list(range(1, 21)),
        "Mediterranean": [4, 8, 20],
        "Gulf of America": [2, 5, 9, 11, 18],
        "San": [14],
        "Auckland": [15],
        "": [1],
        **dict.fromkeys(["Europe", "Eastern Africa", "lima", None], []),
    }
    scope_locations_df = geography.scope_locations(frame("scope string", zip(expected)))
    actual = collect_sorted(scope_locations_df, "scope", "location_id")
    assert {
        scope: [i for name, i in actual if name == scope] for scope in expected
    } == expected


def test_listed_cities_without_a_location_are_reported(store, frame, locations):
    areas_df = frame(
        schemas.AREA_CITIES, [("andes", "region", ["Lima", "Cusco", "Cusco"])]
    )
    report_unmatched_cities(store, Geography(areas_df, locations))
    assert collect_sorted(store.read(schemas.UNMATCHED_CITIES)) == [
        ("region", "andes", "Cusco", 2)
    ]


def test_first_forecast_per_day_is_retained_until_revisions_are_merged(
    store, frame, locations
):
    initial_df = frame(
        FORECAST_RESPONSES, [response(1, "k2", body(item(1, 20.0, wet=True)))]
    )
    revised_df = frame(
        FORECAST_RESPONSES, [response(2, "k2", body(item(1, 25.0), item(2, wind=7.0)))]
    )
    weather_load.load_weather(store, initial_df, locations)
    result = weather_load.load_weather(store, revised_df, locations)
    assert (result.rows_read, result.rows_stored, result.first_id, result.last_id) == (
        1,
        1,
        2,
        2,
    )
    second_day = (2, 2, march(2), 20.0, 50.0, 0.0)
    assert collect_sorted(store.read(WEATHER)) == [
        (1, 2, march(1), 20.0, 50.0, 50.0),
        second_day,
    ]
    assert collect_sorted(store.read(WEATHER_DETAILS)) == [
        (1, 2, march(1), 0.0),
        (2, 2, march(2), 7.0),
    ]

    weather_load.merge_revisions(store, revised_df, locations)
    assert collect_sorted(store.read(WEATHER)) == [
        (1, 2, march(1), 25.0, 50.0, 0.0),
        second_day,
    ]


def test_merge_inserts_weather_details_for_new_day(store, frame, locations):
    responses_df = frame(
        FORECAST_RESPONSES, [response(1, "k2", body(item(1, wind=7.0)))]
    )
    weather_load.merge_revisions(store, responses_df, locations)
    assert collect_sorted(store.read(WEATHER_DETAILS)) == [(1, 2, march(1), 7.0)]


def test_forecast_defaults_can_be_overridden(store, frame, locations):
    responses_df = frame(
        FORECAST_RESPONSES, [response(1, "k1", body(item(1, wet=True)))]
    )
    weather_load.load_weather(
        store, responses_df, locations, placeholders=ForecastDefaults(60.0, 100.0, None)
    )
    assert collect_sorted(store.read(WEATHER), "humidity", "precipitation") == [
        (60.0, 100.0)
    ]
    assert collect_sorted(store.read(WEATHER_DETAILS), "wind_speed") == [(None,)]


def test_all_readers_reject_double_encoded_forecasts_and_trailing_data(
    store, frame, locations
):
    # The double-encoded items and the documents with trailing data are synthetic.
    items = [json.dumps(item(1)), item(2, Link='a "quoted" \\')]
    cache_json = json.dumps({"k1_5": items})
    trailing_data = '],"x":[1'
    responses = [
        response(1, "k1", body(*items)),
        response(2, "k1", body(item(3)) + trailing_data),
    ]
    files_df = frame(
        FILES, [(1, json.dumps({"k2_5": [item(4)]}) + trailing_data), (2, cache_json)]
    )

    log_candidates = weather_load.day_candidates_from_log(
        store, frame(FORECAST_RESPONSES, responses), locations
    )
    forecast_cache.import_cache_files(store, files_df)
    for candidates in (log_candidates, weather_load.cached_days(store, locations)):
        assert collect_sorted(candidates.rows, "location_id", "date") == [(1, march(2))]
    expected_rejects = [(1, "k1", 1, "bad_date"), (2, "k1", None, "bad_body")]
    assert collect_sorted(store.read(schemas.REJECTED_FORECASTS)) == expected_rejects
    assert collect_sorted(store.read(schemas.REJECTED_CACHE_ITEMS)) == [
        ("k1_5", 1, None, "bad_date")
    ]
    assert collect_sorted(parse_cached_forecasts(files_df), "item_pos", "date") == [
        (1, None),
        (2, march(2)),
    ]


def test_invalid_forecasts_are_quarantined_and_fail_strict_load(
    store, frame, locations
):
    # The truncated body and the item with a non-numeric temperature are synthetic.
    mixed_body = body(item(1), item(2, "n/a"))
    responses = [
        response(1, "k1", mixed_body),
        response(2, "k1", "{"),
        response(3, "other", mixed_body),
    ]
    responses_df = frame(FORECAST_RESPONSES, responses * 2)
    with pytest.raises(RejectedInputError, match="bad_temperature"):
        weather_load.load_weather(store, responses_df, locations, strict=True)
    assert not store.exists(WEATHER)
    validate_responses(store, responses_df, locations)
    expected_rejects = [
        (1, "k1", 2, "bad_temperature", mixed_body),
        (2, "k1", None, "bad_body", "{"),
        (3, "other", None, "unknown_key", mixed_body),
    ]
    assert collect_sorted(store.read(schemas.REJECTED_RESPONSES)) == expected_rejects
    assert collect_sorted(store.read(schemas.REJECTED_FORECASTS)) == [
        row[:-1] for row in expected_rejects
    ]


def test_retry_completes_weather_load_interrupted_between_writes(
    store, frame, locations
):
    responses_df = frame(
        FORECAST_RESPONSES, [response(1, "k1", body(item(1, wind=3.0), item(2)))]
    )
    with pytest.raises(Interrupted):
        weather_load.load_weather(FailingStore(store, WEATHER), responses_df, locations)
    assert store.exists(WEATHER_DETAILS) and not store.exists(WEATHER)
    weather_load.load_weather(store, responses_df, locations)
    assert collect_sorted(store.read(WEATHER), "weather_id", "date") == [
        (1, march(1)),
        (2, march(2)),
    ]
    assert collect_sorted(store.read(WEATHER_DETAILS)) == [
        (1, 1, march(1), 3.0),
        (2, 1, march(2), 0.0),
    ]


def test_climate_row_limit_does_not_split_a_source_record(store, frame, geography):
    records_df = frame(
        schemas.ANOMALY_RECORDS, [(n, "globe", str(2024 - n), "1") for n in range(3)]
    )
    candidates = climate_load.climate_candidates(store, records_df, geography)
    results = [climate_load.append_climate(store, candidates, 25) for _ in range(3)]
    assert [result.rows_stored for result in results] == [40, 20, 0]
    assert collect_sorted(store.read(CLIMATE)) == [
        (n + 1, "globe", 2024 - n // 20, 1.0, n % 20 + 1) for n in range(60)
    ]


def test_invalid_number_fails_strict_climate_load(store, frame, geography):
    records_df = frame(schemas.ANOMALY_RECORDS, [(1, "globe", "2020", "0,45")])
    with pytest.raises(RejectedInputError):
        climate_load.load_climate(store, records_df, geography, strict=True)
    assert not store.exists(CLIMATE)
    rejects_df = store.read(schemas.REJECTED_ANOMALIES)
    assert collect_sorted(rejects_df) == [(1, "globe", "2020", "0,45", "bad_anomaly")]


def test_species_row_limit_can_split_a_listing(store, frame, geography):
    rows = [
        make_listing(1, None, "Global"),
        make_listing(2, "", "Global"),
        make_listing(3, "Lynx", "Europe"),
    ]
    listings_df = frame(schemas.SPECIES_RECORDS, rows)
    candidates = species_load.species_candidates(store, listings_df, geography)
    results = [species_load.append_species(store, candidates, 25) for _ in range(3)]
    assert [result.rows_stored for result in results] == [25, 15, 0]
    assert collect_sorted(store.read(SPECIES), "id", "common_name", "location_id") == [
        (n + 1, None if n < 20 else "", n % 20 + 1) for n in range(40)
    ]
    assert collect_sorted(store.read(schemas.REJECTED_LISTINGS)) == [
        (*rows[2], "no_location")
    ]


@pytest.mark.parametrize("keyed", [False, True])
def test_merge_assessments_preserves_ids_and_is_idempotent(
    store, frame, geography, keyed
):
    unchanged_row = (3, None, None, None, 9)
    existing_rows = [
        unchanged_row,
        (5, "Wren", None, "Extinct", 9),
        (8, "Wren", "Stable", "Extinct", 9),
    ]
    store.append(SPECIES, frame(SPECIES, existing_rows))
    if keyed:
        normalize_species(store)
    rows = [
        make_listing(1, "Wren", "Lima", None),
        make_listing(2, "Lark", "Lima"),
        make_listing(3, "", "Lima"),
    ]
    listings_df = frame(schemas.SPECIES_RECORDS, rows)
    species_load.merge_assessments(store, listings_df, geography)
    assert species_load.merge_assessments(store, listings_df, geography).isEmpty()
    assert collect_sorted(read_flat_species(store)) == [
        unchanged_row,
        (5, "Wren", "Stable", None, 9),
        (8, "Wren", "Stable", None, 9),
        (9, "Lark", "Stable", "Vulnerable", 9),
    ]
    assert collect_sorted(
        store.read(schemas.REJECTED_LISTINGS), "src_pos", "reason"
    ) == [(3, "no_name")]


def test_region_store_loads_new_files_incrementally(store, frame):
    anomaly_files = [
        (1, '[["europe", "2020", "1"], ["europe", "?", "1"]]'),
        (2, '[["x", "2021", "2"]]'),
    ]
    species_files = [(1, '{"A": {"Location": "Europe"}}'), (2, '{"B": {}, "A": {}}')]
    region_store.build(
        store, frame(FILES, anomaly_files[:1]), frame(FILES, species_files[:1])
    )
    results = region_store.build(
        store, frame(FILES, anomaly_files), frame(FILES, species_files)
    )
    assert [(result.first_id, result.last_id) for result in results] == [(2, 2), (2, 2)]
    anomalies_df = store.read(schemas.YEARLY_ANOMALIES)
    assert collect_sorted(anomalies_df) == [(1, 2, 2020, 1.0), (2, None, 2021, 2.0)]
    facts_df = store.read(schemas.SPECIES_FACTS)
    assert collect_sorted(facts_df, "id", "species", "geo_key") == [
        (1, "A", 2),
        (2, "B", 0),
    ]
    rejects_df = store.read(schemas.REJECTED_ANOMALY_ENTRIES)
    assert collect_sorted(rejects_df) == [(1, 2, '["europe","?","1"]', "bad_year")]


def test_prepended_source_records_fail_positional_load_but_load_by_key(store, frame):
    def make_source_records(*years):
        anomalies = [(n, "globe", str(year), "1") for n, year in enumerate(years)]
        listings = [
            (n, f"Species {year}", None, None, None, None)
            for n, year in enumerate(years)
        ]
        return frame(schemas.ANOMALY_RECORDS, anomalies), frame(
            schemas.SPECIES_RECORDS, listings
        )

    loaders = region_store.load_anomaly_records, region_store.load_listings
    for load, old_df, new_df in zip(
        loaders, make_source_records(2023, 2022), make_source_records(2024, 2023, 2022)
    ):
        load(store, old_df)
        with pytest.raises(SourceChangedError, match="by key"):
            load(store, new_df)
    for status in ("added", "same"):
        facts_df = region_store.load_by_key(
            store, *make_source_records(2024, 2023, 2022)
        ).where("id >= 3")
        assert collect_sorted(facts_df, "id", "year", "species", "status") == [
            (3, 2024, None, status),
            (3, None, "Species 2024", status),
        ]
