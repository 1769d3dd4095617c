"""Reports built from the city store.

Each table is reduced to one row per location before it is joined, which avoids a many-to-many
join between a location's species and its daily weather.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wildclime.functions.layout import format_fixed_point, pad_right, format_table_row
from wildclime.functions.text import is_named
from wildclime.operators.joins import null_safe_join
from wildclime.operators.loading import quarantine
from wildclime.operators.numbering import number_rows
from wildclime.operators.survivors import keep_first, keep_last
from wildclime.schemas import DAY_KEY, UNNAMED_LOCATIONS
from wildclime.sinks import write_text_report
from wildclime.store import Store
from wildclime.vocabulary import RECENT_YEAR

# Header lines for the two text reports.
LATEST_WEATHER_HEADING = f"""\
Location ID | Date       | Temp (°C) | Precip (%) | Species Name       | Red List Status
{"-" * 80}""".splitlines()
LOCATION_STATS_HEADING = f"""\
Location ID | Avg Temp (°C) | Species Count | Recent Temp Anomaly (°C) | Avg Wind Speed (km/h)
{"-" * 90}""".splitlines()
REPORTED_SPECIES = 25

LATEST_WEATHER_COLUMNS = [
    "location_id",
    "date",
    "temperature",
    "precipitation",
    "common_name",
    "red_list_category",
]


def latest_days(weather: DataFrame) -> DataFrame:
    daily_weather = weather.select(*DAY_KEY, "temperature", "precipitation")
    return keep_last(daily_weather, ["location_id"], ["date"])


def species_with_latest_weather(species: DataFrame, weather: DataFrame) -> DataFrame:
    """Join each named species row to its location's latest weather, retaining its ``id``."""
    named_species = species.where(is_named(F.col("common_name")))
    joined = null_safe_join(named_species, latest_days(weather), ["location_id"])
    return joined.select(*LATEST_WEATHER_COLUMNS, "id")


def latest_per_name(species_weather: DataFrame) -> DataFrame:
    """Return the latest row per name, breaking ties by lowest location id, then species id."""
    return keep_first(
        species_weather, ["common_name"], [-F.unix_date("date"), "location_id", "id"]
    )


def latest_weather(
    species: DataFrame, weather: DataFrame, limit: int | None = None
) -> DataFrame:
    """Return the latest weather per species, optionally for only the first ``limit`` names."""
    latest = latest_per_name(species_with_latest_weather(species, weather))
    if limit is not None:
        latest = latest.orderBy("common_name").limit(limit)
    return latest.select(*LATEST_WEATHER_COLUMNS)


def _mean_per_location(rows: DataFrame, column: str, alias: str) -> DataFrame:
    return rows.groupBy("location_id").agg(F.avg(column).alias(alias))


def species_counts(species: DataFrame) -> DataFrame:
    """Count distinct names per location, including the empty string but excluding nulls."""
    name_count = F.count_distinct("common_name")
    return species.groupBy("location_id").agg(name_count.alias("species_count"))


def recent_anomalies(climate: DataFrame, start_year: int = RECENT_YEAR) -> DataFrame:
    """Return each location's mean anomaly across all its regions from ``start_year`` onward."""
    recent = climate.where(F.col("year") >= start_year)
    return _mean_per_location(recent, "temp_anomaly", "recent_temp_anomaly")


def _temperature_and_species(weather: DataFrame, species: DataFrame) -> DataFrame:
    return (
        _mean_per_location(weather, "temperature", "avg_temp")
        .join(species_counts(species), "location_id", "left")
        .fillna(0, "species_count")
    )


def details_with_weather(weather: DataFrame, details: DataFrame) -> DataFrame:
    return details.join(weather.select(*DAY_KEY), DAY_KEY, "left_semi")


def location_stats(
    weather: DataFrame,
    details: DataFrame,
    species: DataFrame,
    climate: DataFrame,
    start_year: int = RECENT_YEAR,
) -> DataFrame:
    """Return mean temperature, species count, recent anomaly and mean wind speed per location.

    Only locations with weather are included. If the two weather tables have the same bucketing,
    only their per-location aggregates are shuffled.
    """
    return stats_with_wind(
        weather, details_with_weather(weather, details), species, climate, start_year
    )


def stats_with_wind(
    weather: DataFrame,
    matched_details: DataFrame,
    species: DataFrame,
    climate: DataFrame,
    start_year: int = RECENT_YEAR,
) -> DataFrame:
    """Compute `location_stats` from a precomputed `details_with_weather` result."""
    return (
        _temperature_and_species(weather, species)
        .join(recent_anomalies(climate, start_year), "location_id", "left")
        .join(
            _mean_per_location(matched_details, "wind_speed", "avg_wind_speed"),
            "location_id",
            "left",
        )
    )


def with_city(rows: DataFrame, locations: DataFrame) -> DataFrame:
    """Add ``city``, which is null for an unnamed or unknown location."""
    return null_safe_join(
        rows, locations.select("location_id", "city"), ["location_id"], "left"
    )


def chart_series(
    store: Store,
    weather: DataFrame,
    species: DataFrame,
    locations: DataFrame,
    *,
    strict: bool = False,
) -> DataFrame:
    """Return the data for the temperature and species bar charts, numbered in location order.

    A location with weather but no name is quarantined, or fails the job in strict mode.
    """
    bars = with_city(_temperature_and_species(weather, species), locations)
    bars = bars.withColumn("reason", F.when(F.isnull("city"), "no_name"))
    valid_bars = quarantine(
        store, UNNAMED_LOCATIONS, bars, ["no_name"] if strict else ()
    )
    series = valid_bars.select(
        "location_id", F.col("city").alias("location_name"), "avg_temp", "species_count"
    )
    return number_rows(series, ["location_id"], "bar_no").rows


def daily_series(
    weather: DataFrame, details: DataFrame, locations: DataFrame
) -> DataFrame:
    """Enrich each weather row with its wind speed and city."""
    daily_weather = weather.join(keep_first(details, DAY_KEY, ["id"]), DAY_KEY, "left")
    return with_city(daily_weather, locations).select(
        *DAY_KEY,
        "city",
        "temperature",
        "humidity",
        "precipitation",
        "wind_speed",
        F.isnotnull("id").alias("has_details"),
    )


def write_latest_weather_report(
    species: DataFrame,
    weather: DataFrame,
    output_dir: str,
    limit: int | None = REPORTED_SPECIES,
) -> DataFrame:
    """Write `latest_weather` for up to ``limit`` species as fixed-width text; return the lines."""
    line = format_table_row(
        pad_right(F.col("location_id"), 11),
        pad_right(F.col("date"), 10),
        pad_right(format_fixed_point(F.col("temperature"), 1), 9),
        pad_right(format_fixed_point(F.col("precipitation"), 1), 10),
        pad_right(F.col("common_name"), 18),
        pad_right(F.col("red_list_category")),
    )
    rows = latest_weather(species, weather, limit)
    return write_text_report(
        rows, output_dir, LATEST_WEATHER_HEADING, line, "common_name"
    )


def write_location_stats_report(stats: DataFrame, output_dir: str) -> DataFrame:
    """Write `location_stats` as fixed-width text, showing a null anomaly or wind speed as zero."""
    line = format_table_row(
        pad_right(F.col("location_id"), 11),
        pad_right(format_fixed_point(F.col("avg_temp"), 1), 13),
        pad_right(F.col("species_count"), 13),
        pad_right(format_fixed_point(F.zeroifnull("recent_temp_anomaly"), 2), 23),
        pad_right(format_fixed_point(F.zeroifnull("avg_wind_speed"), 1), 7),
    )
    return write_text_report(
        stats, output_dir, LOCATION_STATS_HEADING, line, "location_id"
    )
