"""Table statistics and data quality checks for constraints that Parquet cannot enforce."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wildclime.functions.text import is_named
from wildclime.operators.joins import null_safe_join, stack
from wildclime.schemas import CLIMATE, DAY_KEY, SPECIES, WEATHER, WEATHER_DETAILS, Table
from wildclime.store import Store
from wildclime.vocabulary import CATEGORIES, TRENDS

_BLOCK_DAYS = 64


def catalog(store: Store, tables: Sequence[Table]) -> DataFrame:
    """Return each table's stored columns, row count and maximum id, after which loads continue."""
    return stack(
        store.read(table).agg(
            F.lit(table.name).alias("table_name"),
            F.lit(",".join(store.columns(table))).alias("column_names"),
            F.count("*").alias("row_count"),
            F.coalesce(F.max(table.id_column), F.lit(0)).alias("max_id"),
        )
        for table in tables
    )


def row_stats_by_location(store: Store, table: Table, value_column: str) -> DataFrame:
    """Return the row count, id range and non-null count of ``value_column`` per location."""
    return (
        store.read(table)
        .groupBy(F.lit(table.name).alias("table_name"), "location_id")
        .agg(
            F.count("*").alias("row_count"),
            F.min(table.id_column).alias("first_id"),
            F.max(table.id_column).alias("last_id"),
            F.count(value_column).alias("value_count"),
        )
    )


def _daily_row_counts(weather: DataFrame, details: DataFrame) -> DataFrame:
    """Return each table's row count and minimum id for every location and day in either table."""
    combined = stack(
        [weather.select(*DAY_KEY, "weather_id"), details.select(*DAY_KEY, "id")]
    )
    return combined.groupBy(*DAY_KEY).agg(
        F.count("weather_id").alias("weather_rows"),
        F.count("id").alias("detail_rows"),
        F.min("weather_id").alias("weather_id"),
        F.min("id").alias("id"),
    )


def reconcile_weather_by_location(weather: DataFrame, details: DataFrame) -> DataFrame:
    """Count each location's rows in both weather tables and the days present in only one."""
    return (
        _daily_row_counts(weather, details)
        .groupBy("location_id")
        .agg(
            F.sum("weather_rows").alias("weather_rows"),
            F.sum("detail_rows").alias("detail_rows"),
            F.count_if(F.col("detail_rows") == 0).alias("days_without_details"),
            F.count_if(F.col("weather_rows") == 0).alias("days_without_weather"),
        )
    )


def _aggregate_violations(
    table: Table, rule: str, is_violation: Column, weight: Column
) -> Column:
    """Build the aggregate for one rule, counting each input row as ``weight`` table rows."""
    return F.struct(
        F.lit(table.name).alias("table_name"),
        F.lit(rule).alias("rule"),
        F.coalesce(F.sum(weight), F.lit(0)).alias("rows_checked"),
        F.coalesce(F.sum(F.when(is_violation, weight)), F.lit(0)).alias("violations"),
        F.min(F.when(is_violation, F.col(table.id_column))).alias("first_id"),
    )


def check_integrity(store: Store, locations: DataFrame) -> DataFrame:
    """Return the violation count and first failing id per table and rule. Reads each table once."""
    known_locations = locations.select("location_id", F.lit(True).alias("known"))
    is_orphan = F.isnull("known")
    unit_weight = F.lit(1)
    weather_rows = F.col("weather_rows")
    detail_rows = F.col("detail_rows")

    def evaluate_rules(df: DataFrame, *rules: Column) -> DataFrame:
        joined = null_safe_join(df, known_locations, ["location_id"], "left")
        return joined.agg(F.array(*rules).alias("findings")).select(
            F.inline("findings")
        )

    def is_invalid_label(column: str, labels: Sequence[str]) -> Column:
        return F.isnull(column) | ~F.col(column).isin(*labels)

    weather_results = evaluate_rules(
        _daily_row_counts(store.read(WEATHER), store.read(WEATHER_DETAILS)),
        _aggregate_violations(WEATHER, "unknown_location", is_orphan, weather_rows),
        _aggregate_violations(WEATHER, "unpaired_day", detail_rows == 0, weather_rows),
        _aggregate_violations(
            WEATHER_DETAILS, "unknown_location", is_orphan, detail_rows
        ),
        _aggregate_violations(
            WEATHER_DETAILS, "unpaired_day", weather_rows == 0, detail_rows
        ),
    )
    species_results = evaluate_rules(
        store.read(SPECIES),
        _aggregate_violations(SPECIES, "unknown_location", is_orphan, unit_weight),
        _aggregate_violations(
            SPECIES, "unnamed", ~is_named(F.col("common_name")), unit_weight
        ),
        _aggregate_violations(
            SPECIES,
            "unknown_trend",
            is_invalid_label("population_status", TRENDS),
            unit_weight,
        ),
        _aggregate_violations(
            SPECIES,
            "unknown_category",
            is_invalid_label("red_list_category", CATEGORIES),
            unit_weight,
        ),
    )
    climate_results = evaluate_rules(
        store.read(CLIMATE),
        _aggregate_violations(CLIMATE, "unknown_location", is_orphan, unit_weight),
    )
    return stack([weather_results, species_results, climate_results])


def find_coverage_gaps(weather: DataFrame) -> DataFrame:
    """Find each location's missing date ranges between its first date and the table's latest.

    Days are packed into one bitmask per block before the shuffle, so the window that finds a
    location's next date runs over blocks instead of individual rows.
    """
    day = F.unix_date("date")
    first_day = F.col("first_day")
    offset = F.pmod(day, F.lit(_BLOCK_DAYS))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), offset)
    blocks = weather.groupBy("location_id", (day - offset).alias("first_day")).agg(
        F.bit_or(bit).alias("mask")
    )
    present_days = F.filter(
        F.sequence(first_day, first_day + _BLOCK_DAYS - 1),
        lambda _, i: F.getbit("mask", i) == 1,
    )
    block_window = Window.partitionBy("location_id").orderBy("first_day")
    next_block_day = F.lead(F.col("day")[0]).over(block_window)
    next_days = F.concat(F.slice("day", 2, _BLOCK_DAYS), F.array(next_block_day))
    day_pairs = (
        blocks.withColumn("day", present_days)
        .withColumn("next_day", next_days)
        .select("location_id", F.inline(F.arrays_zip("day", "next_day")))
    )
    last_missing_day = F.coalesce(
        F.col("next_day") - 1, weather.agg(F.max(day)).scalar()
    )
    return day_pairs.select(
        "location_id",
        F.date_from_unix_date(F.col("day") + 1).alias("gap_start"),
        F.date_from_unix_date(last_missing_day).alias("gap_end"),
        (last_missing_day - F.col("day")).alias("missing_days"),
        F.isnull("next_day").alias("is_open"),
    ).where(F.col("missing_days") > 0)
