"""City store reports, data quality checks and end-to-end load and report pipelines."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wildclime.operators.joins import stack
from wildclime.plans import (
    audit,
    categories,
    forecast_cache,
    habitats,
    programs,
    repair,
    reports,
)
from wildclime.plans.fetching import replay
from wildclime.plans.geography import Geography
from wildclime.plans.weather_load import merge_revisions
from wildclime.schemas import (
    ANOMALY_RECORDS,
    CITY_TABLES,
    CLIMATE,
    FORECAST_RESPONSES,
    LOCATIONS,
    SPECIES,
    SPECIES_RECORDS,
    WEATHER,
    WEATHER_DETAILS,
    YEARLY_ANOMALIES,
    Table,
)
from wildclime.scratch import new_scratch_path
from wildclime.session import run_concurrently
from wildclime.sources.tables import DataFolder


def location_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean temperature, species count, recent anomaly and mean wind speed per location."""
    return reports.location_stats(*map(DataFolder(spark, data_dir).read, CITY_TABLES))


def location_stats_bucketed(
    spark: SparkSession, data_dir: str, buckets: int | None = None
) -> DataFrame:
    """Compute per-location statistics using a bucketed join of the two weather tables.

    Both tables are bucketed identically to avoid a shuffle, by default with one bucket per core.
    """
    store = DataFolder(spark, data_dir).trial_store(*CITY_TABLES)
    programs.bucket_weather(store, buckets or spark.sparkContext.defaultParallelism)
    return programs.stored_location_stats(store)


def location_stats_after_merge(
    spark: SparkSession, data_dir: str, buckets: int | None = None
) -> DataFrame:
    """Merge the response log into the bucketed weather tables and compute per-location statistics.

    The statistics query shuffles only the rows for the merged days.
    """
    data = DataFolder(spark, data_dir)
    store = data.trial_store(*CITY_TABLES)
    programs.bucket_weather(store, buckets or spark.sparkContext.defaultParallelism)
    merge_revisions(store, data.documents(FORECAST_RESPONSES), data.read(LOCATIONS))
    return programs.stored_location_stats(store)


def location_stats_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the statistics of all locations as a text report, and return its lines."""
    output_dir = output or new_scratch_path(spark, "report")
    return reports.write_location_stats_report(
        location_stats(spark, data_dir), output_dir
    )


def location_chart_series(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return mean temperature and species count by location name for the bar charts."""
    data = DataFolder(spark, data_dir)
    tables = map(data.read, (WEATHER, SPECIES, LOCATIONS))
    return reports.chart_series(data.trial_store(), *tables, strict=strict)


def latest_weather_per_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest weather for each named species across all of its locations."""
    data = DataFolder(spark, data_dir)
    return reports.latest_weather(data.read(SPECIES), data.read(WEATHER))


def latest_weather_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the latest weather for the first 25 species as a text report, and return its lines."""
    data = DataFolder(spark, data_dir)
    output_dir = output or new_scratch_path(spark, "report")
    return reports.write_latest_weather_report(
        data.read(SPECIES), data.read(WEATHER), output_dir
    )


def daily_weather_with_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily weather per location, enriched with wind speed and city name."""
    data = DataFolder(spark, data_dir)
    return reports.daily_series(*map(data.read, (WEATHER, WEATHER_DETAILS, LOCATIONS)))


def species_weather_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the weather records for each species across all of its locations."""
    data = DataFolder(spark, data_dir)
    return habitats.weather_exposure(data.read(SPECIES), data.read(WEATHER))


def threatened_species_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all locations by threatened species and include their warming and latest temperature."""
    data = DataFolder(spark, data_dir)
    return habitats.threat_hotspots(*map(data.read, (SPECIES, CLIMATE, WEATHER)))


def weather_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each location's missing date ranges, caused by capped loads and failed requests."""
    return audit.find_coverage_gaps(DataFolder(spark, data_dir).read(WEATHER))


def store_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows with an unknown location, an unmatched weather day or an unknown label."""
    data = DataFolder(spark, data_dir)
    return audit.check_integrity(data.trial_store(*CITY_TABLES), data.read(LOCATIONS))


def repair_city_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive rows violating referential or key constraints, fix labels and return the changes."""
    data = DataFolder(spark, data_dir)
    return repair.repair_city_store(
        data.trial_store(*CITY_TABLES), data.read(LOCATIONS)
    )


def store_catalog(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """Create missing tables idempotently and describe every table."""
    store = DataFolder(spark, data_dir).trial_store(*CITY_TABLES)
    tables = (*CITY_TABLES, YEARLY_ANOMALIES)
    for table in tables * runs:
        store.ensure(table)
    return audit.catalog(store, tables)


def compact_store(spark: SparkSession, data_dir: str, appends: int = 8) -> DataFrame:
    """Write the city tables in several appends, compact them, and return row and file counts."""
    data = DataFolder(spark, data_dir)
    store = data.trial_store()

    def populate(table: Table) -> int:
        batch_id_expr = F.pmod(F.xxhash64(table.id_column), F.lit(appends))
        for batch_id in range(appends):
            store.append(table, data.read(table).where(batch_id_expr == batch_id))
        return len(store.read(table).inputFiles())

    files_before = run_concurrently(
        spark, *(partial(populate, table) for table in CITY_TABLES)
    )
    programs.compact_city_store(store)
    value_columns = ("temperature", "wind_speed", "common_name", "temp_anomaly")
    return stack(
        audit.row_stats_by_location(store, table, value_column)
        .withColumn("files_before", F.lit(file_count).cast("long"))
        .withColumn(
            "files_after", F.lit(len(store.read(table).inputFiles())).cast("long")
        )
        for table, value_column, file_count in zip(
            CITY_TABLES, value_columns, files_before
        )
    )


def bootstrap_location_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the city store from raw inputs only, then compute per-location statistics."""
    data = DataFolder(spark, data_dir)
    return programs.bootstrap(
        data.trial_store(),
        data.documents(FORECAST_RESPONSES),
        data.read(SPECIES_RECORDS),
        data.read(ANOMALY_RECORDS),
        Geography.of(data),
    )


def load_and_report_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load weather (cache first), write all reports and return per-location statistics."""
    data = DataFolder(spark, data_dir)
    store = data.trial_store(*CITY_TABLES)
    locations = data.read(LOCATIONS)
    forecast_cache.import_cache_files(store, data.landed("forecast_cache"))
    provider = replay(data.read(FORECAST_RESPONSES), store, locations)
    counts = categories.counts_in_listings(data.read(SPECIES_RECORDS))
    output_dir = output or new_scratch_path(spark, "reports")
    return programs.load_and_report(store, locations, provider, counts, output_dir)
