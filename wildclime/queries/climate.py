"""Validation, load and analysis jobs for yearly temperature anomalies."""

from pyspark.sql import DataFrame, SparkSession

from wildclime.operators.loading import run_capped_loads
from wildclime.plans import anomalies, climate_load
from wildclime.plans.geography import Geography
from wildclime.schemas import ANOMALY_RECORDS, CLIMATE
from wildclime.sources.tables import DataFolder


def validate_anomaly_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every scraped anomaly record, including revisions that a load would ignore."""
    data = DataFolder(spark, data_dir)
    records = data.read(ANOMALY_RECORDS)
    return anomalies.classify_records(data.trial_store(), records, Geography.of(data))


def load_climate(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Fan out regional anomalies to their cities, then insert and return the new rows."""
    data = DataFolder(spark, data_dir)
    store = data.trial_store(CLIMATE)
    records = data.read(ANOMALY_RECORDS)
    load_result = climate_load.load_climate(
        store, records, Geography.of(data), strict=strict
    )
    return CLIMATE.conform(load_result.rows)


def load_climate_capped(
    spark: SparkSession, data_dir: str, cap: int = 25, runs: int = 3
) -> DataFrame:
    """Load anomalies in batches, ending each after the record that reaches ``cap`` new rows."""
    data = DataFolder(spark, data_dir)
    store = data.trial_store(CLIMATE)
    inputs = data.read(ANOMALY_RECORDS), Geography.of(data)
    loaded = run_capped_loads(
        lambda n: climate_load.load_climate(store, *inputs, cap=n), [cap] * runs
    )
    return loaded.select(
        "run_no", "src_pos", "region", "year", "location_id", "temp_anomaly"
    )


def anomaly_decade_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean anomaly, warmest year and previous decade's mean per region and decade."""
    return anomalies.decade_means(DataFolder(spark, data_dir).read(ANOMALY_RECORDS))


def fit_warming_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear warming trend per region and project it one year ahead."""
    return anomalies.warming_trends(DataFolder(spark, data_dir).read(ANOMALY_RECORDS))
