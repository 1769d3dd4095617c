"""Test that jobs handle duplicate (location, day) rows, since Parquet cannot enforce uniqueness."""

import pytest

from tests import odd_tables
from tests.support import assert_same_rows, march, collect_sorted, run_sql, write_tables
from wildclime.queries import reports, reports_sql, streams, weather
from wildclime.schemas import WEATHER, WEATHER_DETAILS

WEATHER_ROWS = [
    *odd_tables.WEATHER,
    (10, 1, march(2), 8.0, 50.0, 0.0),
    (11, 3, march(1), 6.0, 50.0, 50.0),
]
WEATHER_DETAIL_ROWS = [
    *odd_tables.WEATHER_DETAILS,
    (10, 1, march(2), 6.0),
    (11, 1, march(3), 7.0),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    tables = {
        **odd_tables.TABLES,
        WEATHER: WEATHER_ROWS,
        WEATHER_DETAILS: WEATHER_DETAIL_ROWS,
    }
    return write_tables(tmp_path_factory.mktemp("repeated"), tables)


@pytest.mark.parametrize(
    "query, statement",
    [
        (reports.location_stats, reports_sql.LOCATION_STATS),
        (streams.stream_location_stats, reports_sql.LOCATION_STATS),
        (reports.species_weather_exposure, reports_sql.SPECIES_WEATHER_EXPOSURE),
        (reports.store_integrity_audit, reports_sql.STORE_INTEGRITY_AUDIT),
        (reports.weather_coverage_gaps, reports_sql.WEATHER_COVERAGE_GAPS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_duplicates_do_not_bias_aggregates_of_joined_tables(
    spark, data_dir, query, statement
):
    assert_same_rows(query(spark, data_dir).collect(), run_sql(data_dir, statement)[1])


def test_daily_weather_uses_first_details_row_per_day(spark, data_dir):
    daily_df = reports.daily_weather_with_wind(spark, data_dir)
    assert daily_df.count() == len(WEATHER_ROWS)
    assert (
        collect_sorted(daily_df.where("location_id = 1 AND has_details"), "wind_speed")
        == [(0.0,)] * 2
    )


def test_existing_duplicates_do_not_affect_inserted_rows(spark, data_dir, odd_dir):
    actual_df, expected_df = (
        weather.load_weather(spark, path) for path in (data_dir, odd_dir)
    )
    assert collect_sorted(actual_df) == collect_sorted(expected_df)
