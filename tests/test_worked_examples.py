"""Test reports against hand-calculated results for a small synthetic dataset."""

import json

import pytest

from tests.support import (
    assert_same_rows,
    body,
    card,
    item,
    march,
    response,
    collect_sorted,
    table_row,
    write_tables,
)
from wildclime import DataFolder, schemas
from wildclime.cli import queries_by_name
from wildclime.operators.loading import RejectedInputError
from wildclime.plans import anomalies, programs, region_store, reports

QUERIES = queries_by_name()

ANOMALY_DOCUMENT = [
    ["globe", "2019", "9"],
    ["globe", "2020", "1"],
    ["globe", "2020", "7"],
    ["Globe", "2021", "2"],
    ["arctic", "2021", "5"],
]
SPECIES_DOCUMENT = {
    "A": {
        "Common Name": "Wren",
        "Red List Category": "Vulnerable",
        "Location": "Global",
    },
    "B": {"Common Name": "Lark", "Red List Category": "Least Concern"},
    "C": {
        "Common Name": "Lynx",
        "Red List Category": "Data Deficient",
        "Location": "Europe",
    },
}
TABLES = {
    schemas.LOCATIONS: [(1, "k1", "Lima"), (2, "k2", None)],
    schemas.AREA_CITIES: [
        ("globe", "region", ["Lima"]),
        ("europe", "region", []),
        ("Global", "scope", ["Lima"]),
    ],
    schemas.WEATHER: [
        (1, 1, march(1), 10.0, 50.0, 50.0),
        (2, 1, march(4), 20.0, 50.0, 0.0),
        (3, 2, march(2), 30.0, 50.0, 0.0),
        (4, 2, march(3), None, 50.0, 0.0),
    ],
    schemas.WEATHER_DETAILS: [
        (1, 1, march(1), 0.0),
        (2, 1, march(4), 8.0),
        (3, 2, march(9), 50.0),
    ],
    schemas.SPECIES: [
        (1, "Wren", "Decreasing", "Vulnerable", 1),
        (2, "Wren", "Stable", "Endangered", 2),
        (3, "Lark", "Decreasing", "Least Concern", 1),
        (4, "", None, "vulnerable", 1),
        (5, "Toad", "Stable", "Extinct", 9),
    ],
    schemas.CLIMATE: [
        (1, "globe", 2019, 9.0, 1),
        (2, "globe", 2020, 1.0, 1),
        (3, "africa", 2021, 2.0, 1),
    ],
    schemas.FORECAST_RESPONSES: [
        response(1, "k1", body(item(1, 10.0), item(2, 20.0), item(3)), hour=1),
        response(2, "k1", body(item(1, 13.0, wet=True), item(2, 19.0)), hour=9),
        response(3, "k1", body(item(1, 99.0)), hour=5),
    ],
    schemas.ANOMALY_RECORDS: [
        (1, "globe", "2019", "0"),
        (2, "globe", "2020", "3"),
        (3, "globe", "2021", "3"),
        (4, "globe", "2020", "3.0"),
        (5, "globe", "2020", "8"),
        (6, "globe", "20", "x"),
        (7, "globe", "2022", "x"),
        (8, "arctic", "2020", "1"),
        (9, "europe", "2020", "1"),
    ],
    schemas.SPECIES_RECORDS: [
        (1, "A", "Wren", None, "Least Concern", "Global"),
        (2, "A", "Owl", None, "Endangered", "Global"),
        (3, "B", "Owl", None, None, "Li"),
        (4, "B", "Owl", None, "Vulnerable", "Oslo"),
        (5, "C", "Wren", None, "Data Deficient", None),
    ],
    schemas.LANDED_FILES: [
        (1, "anomalies", json.dumps(ANOMALY_DOCUMENT)),
        (2, "species", json.dumps(SPECIES_DOCUMENT)),
    ],
    schemas.ANOMALY_PAGES: [
        (
            1,
            "",
            "globe",
            "".join(map(table_row, ["", 2022, 2022, 2020, "?"], ["", 4, 5, 1, 1])),
        ),
        (2, "", "arctic", table_row("", "") + table_row(2021, 5)),
    ],
    schemas.SPECIES_PAGES: [
        (1, "", card("D") + card("A", "Wren", "Unknown") + card("B", "Lark"))
    ],
}

EXPECTED = {
    "location_stats": [(1, 15.0, 3, 1.5, 4.0), (2, 30.0, 1, None, None)],
    "threatened_species_hotspots": [
        (1, 2, 1, 1, 1.5, 20.0, 1),
        (2, 1, 1, 0, None, None, 1),
        (9, 1, 0, 0, None, None, 3),
    ],
    "species_weather_exposure": [
        ("Lark", 1, 2, 15.0, 10.0, 20.0, 0.5, march(4)),
        ("Wren", 2, 4, 20.0, 10.0, 30.0, 0.25, march(4)),
    ],
    "weather_coverage_gaps": [
        (1, march(2), march(3), 2, False),
        (2, march(4), march(4), 1, True),
    ],
    "store_integrity_audit": [
        ("weather", "unknown_location", 4, 0, None),
        ("weather", "unpaired_day", 4, 2, 3),
        ("weather_details", "unknown_location", 3, 0, None),
        ("weather_details", "unpaired_day", 3, 1, 3),
        ("species", "unknown_location", 5, 1, 5),
        ("species", "unnamed", 5, 1, 4),
        ("species", "unknown_trend", 5, 1, 4),
        ("species", "unknown_category", 5, 1, 4),
        ("climate", "unknown_location", 3, 0, None),
    ],
    "forecast_revision_drift": [(1, 2, 1.0, 2.0, 3.0, 1)],
    "anomaly_decade_means": [
        ("arctic", 2020, 1, 1.0, 2020, None),
        ("europe", 2020, 1, 1.0, 2020, None),
        ("globe", 2010, 1, 0.0, 2019, None),
        ("globe", 2020, 2, 3.0, 2021, 0.0),
    ],
    # The linear fit of 0, 3, 3 predicts 0.5, 2, 3.5, with residuals -0.5, 1, -0.5.
    "fit_warming_trends": [("globe", 3, 2021, 15.0, 5.0, 0.5**0.5)],
    "validate_anomaly_records": [
        (1, 2019, 0.0, "accepted", 1),
        (2, 2020, 3.0, "accepted", 2),
        (3, 2021, 3.0, "accepted", 3),
        (4, 2020, 3.0, "repeat", 2),
        (5, 2020, 8.0, "revision", 2),
        (6, None, None, "bad_year", None),
        (7, 2022, None, "bad_anomaly", None),
        (8, 2020, 1.0, "unknown_region", None),
        (9, 2020, 1.0, "no_location", None),
    ],
    "category_transitions": [
        ("Least Concern", "Endangered", "worse", 1),
        ("Not Evaluated", "Vulnerable", "unassessed", 1),
    ],
    "common_name_collisions": [("Owl", 2, 2, "A", "B")],
    "species_load_summary": [(5, 2, 3, 1, 1, 1, 6, 6)],
    "regional_warming_and_threat": [
        ("globe", 2, 1, 0.5, 2, 1.5),
        *(
            (region, 0, 0, None, 0, None)
            for region in ("africa", "europe", "gulfOfAmerica")
        ),
    ],
    "reconcile_species_stores": [
        ("Lark", 1, 1, "2", "2", "agree"),
        ("Lynx", 0, 1, None, "1", "region_only"),
        ("Toad", 1, 0, "8", None, "city_only"),
        ("Wren", 2, 1, "4,5", "4", "conflict"),
    ],
    "rescrape_region_store": [
        ("yearly", 1, 0, 2019, 9.0, *[None] * 5, "unlisted"),
        ("yearly", 2, 0, 2020, 1.0, *[None] * 5, "same"),
        ("yearly", 3, 0, 2020, 7.0, *[None] * 5, "differs"),
        ("yearly", 4, 0, 2021, 2.0, *[None] * 5, "unlisted"),
        ("yearly", 5, None, 2021, 5.0, *[None] * 5, "unlisted"),
        ("yearly", 6, 0, 2022, 4.0, *[None] * 5, "added"),
        ("species", 1, *[None] * 3, "A", "Wren", 0, 0, 4, "same"),
        ("species", 2, *[None] * 3, "B", "Lark", 0, 0, 2, "differs"),
        ("species", 3, *[None] * 3, "C", "Lynx", 0, 2, 1, "unlisted"),
        ("species", 4, *[None] * 3, "D", "Sample", 1, 0, 4, "added"),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, data_dir, name):
    assert_same_rows(QUERIES[name](spark, data_dir).collect(), EXPECTED[name])


def test_steep_linear_trend_has_near_zero_rmse(frame):
    linear_records = [
        (year, "globe", str(year), str(1234.5 * year)) for year in range(1924, 2025)
    ]
    assert (
        anomalies.warming_trends(frame(schemas.ANOMALY_RECORDS, linear_records))
        .first()
        .rmse
        < 1e-6
    )


def test_chart_series_quarantines_unnamed_location_and_raises_in_strict_mode(
    spark, data_dir, store
):
    data = DataFolder(spark, data_dir)
    tables = [
        data.read(table)
        for table in (schemas.WEATHER, schemas.SPECIES, schemas.LOCATIONS)
    ]
    assert collect_sorted(reports.chart_series(store, *tables)) == [
        (1, 1, "Lima", 15.0, 3)
    ]
    with pytest.raises(RejectedInputError, match="no_name"):
        reports.chart_series(store, *tables, strict=True)
    assert collect_sorted(store.read(schemas.UNNAMED_LOCATIONS)) == [(2, "no_name")]


@pytest.mark.parametrize(
    "min_key, categories",
    [(1, ["Data Deficient", "Endangered", "Vulnerable"]), (5, ["Endangered"])],
)
def test_category_counts_filter_by_minimum_category_key(
    spark, data_dir, min_key, categories
):
    counts_df = QUERIES["category_counts_export"](spark, data_dir, min_key)
    assert collect_sorted(counts_df) == [
        ("globe", category, 1) for category in categories
    ]


def test_normalized_report_limit_returns_first_species_by_name(spark, data_dir):
    latest_df = QUERIES["latest_weather_normalized"](spark, data_dir, limit=1)
    assert collect_sorted(latest_df) == [
        (1, march(4), 20.0, 0.0, "Lark", "Least Concern")
    ]


def test_rescrape_is_idempotent_for_facts_and_rejects(spark, data_dir, store):
    data = DataFolder(spark, data_dir)
    region_store.build(store, data.landed("anomalies"), data.landed("species"))
    pages = data.read(schemas.ANOMALY_PAGES), data.read(schemas.SPECIES_PAGES)
    runs = (
        programs.rescrape(store, *pages, f"{store.root}-snapshots") for _ in range(2)
    )
    assert [facts_df.where("status = 'added'").count() for facts_df in runs] == [2, 0]
    rejects = collect_sorted(store.read(schemas.REJECTED_ANOMALIES), "region", "reason")
    assert rejects == [("arctic", "unknown_region"), ("globe", "bad_year")]


def test_compact_writes_one_file_per_table_and_preserves_rows(spark, data_dir):
    result_df = QUERIES["compact_store"](spark, data_dir)
    assert collect_sorted(
        result_df.where("files_before >= 8 AND files_after = 1"), *result_df.columns[:6]
    ) == [
        ("climate", 1, 3, 1, 3, 3),
        ("species", 1, 3, 1, 4, 3),
        ("species", 2, 1, 2, 2, 1),
        ("species", 9, 1, 5, 5, 1),
        ("weather", 1, 2, 1, 2, 2),
        ("weather", 2, 2, 3, 4, 1),
        ("weather_details", 1, 2, 1, 2, 2),
        ("weather_details", 2, 1, 3, 3, 1),
    ]
