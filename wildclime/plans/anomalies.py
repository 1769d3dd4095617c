"""Validate scraped yearly temperature anomalies and compute warming trends."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wildclime.functions.parsing import parse_decimal, parse_year
from wildclime.operators.joins import null_safe_join, stack
from wildclime.operators.loading import quarantine, append_missing_rows
from wildclime.operators.survivors import keep_first
from wildclime.plans.geography import Geography
from wildclime.schemas import REJECTED_ANOMALIES, REJECTED_ANOMALY_ENTRIES, Table
from wildclime.scratch import materialize
from wildclime.store import Store

NUMERIC_REJECT_REASONS = ("bad_year", "bad_anomaly")
REGION_YEAR_KEY = ["region", "year"]


def validate_numeric_fields(records: DataFrame) -> DataFrame:
    """Parse ``year`` and ``anomaly`` into new numeric columns and set ``reason`` on failure."""
    parsed_columns = {
        "year_number": parse_year(F.col("year")),
        "anomaly_number": parse_decimal(F.col("anomaly")),
    }
    reason = F.coalesce(
        F.col("reason") if "reason" in records.columns else F.lit(None),
        F.when(F.isnull("year_number"), "bad_year"),
        F.when(F.isnull("anomaly_number"), "bad_anomaly"),
    )
    return records.withColumns(parsed_columns).withColumn("reason", reason)


def _use_numeric_columns(validated: DataFrame) -> DataFrame:
    return validated.drop("year", "anomaly").withColumnsRenamed(
        {"year_number": "year", "anomaly_number": "anomaly"}
    )


def quarantine_invalid_anomalies(
    store: Store, reject_table: Table, validated: DataFrame, *, strict: bool = False
) -> DataFrame:
    """Quarantine rows that failed `validate_numeric_fields`; return the rest with parsed values."""
    return _use_numeric_columns(
        quarantine(
            store, reject_table, validated, NUMERIC_REJECT_REASONS if strict else ()
        )
    )


def validate_entries(store: Store, entries: DataFrame) -> DataFrame:
    """Return valid anomaly document entries with parsed values and quarantine the rest."""
    rejected_text = F.when(F.isnotnull("reason"), F.col("text"))
    validated = validate_numeric_fields(entries).withColumn("text", rejected_text)
    return quarantine_invalid_anomalies(store, REJECTED_ANOMALY_ENTRIES, validated)


def valid_anomalies(
    store: Store, records: DataFrame, *, strict: bool = False
) -> DataFrame:
    """Return valid records with numeric ``year`` and ``anomaly`` and quarantine the rest.

    In strict mode, an invalid year or anomaly fails the job.
    """
    return quarantine_invalid_anomalies(
        store, REJECTED_ANOMALIES, validate_numeric_fields(records), strict=strict
    )


def split_anomalies(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return valid records with parsed values, and rejects with raw values and a ``reason``."""
    validated = validate_numeric_fields(records)
    return _use_numeric_columns(validated.where(F.isnull("reason"))), validated.where(
        F.isnotnull("reason")
    )


def first_per_region_year(anomalies: DataFrame) -> DataFrame:
    """Deduplicate by region and year, keeping the first scraped value as loads do."""
    values = anomalies.select(*REGION_YEAR_KEY, "anomaly", "src_pos")
    return keep_first(values, REGION_YEAR_KEY, ["src_pos"])


def classify_records(
    store: Store, records: DataFrame, geography: Geography
) -> DataFrame:
    """Set each record's ``verdict`` to its reject reason, 'accepted', 'repeat' or 'revision'."""
    location_counts = (
        geography.members_of("region")
        .groupBy("region")
        .agg(F.count("*").alias("locations"))
    )
    regions = geography.areas("region").join(location_counts, "region", "left")
    reason = F.coalesce(
        "reason",
        F.when(F.isnull("has_cities"), "unknown_region"),
        F.when(F.isnull("locations"), "no_location"),
    )
    validated = null_safe_join(
        validate_numeric_fields(records), regions, ["region"], "left"
    )
    validated = materialize(validated.withColumn("reason", reason))
    rejects = validated.where(F.isnotnull("reason"))
    append_missing_rows(store, REJECTED_ANOMALIES, rejects)

    valid = _use_numeric_columns(validated.where(F.isnull("reason")))
    accepted = first_per_region_year(valid).toDF(
        *REGION_YEAR_KEY, "accepted_anomaly", "accepted_pos"
    )
    classified = null_safe_join(valid, accepted, REGION_YEAR_KEY).withColumn(
        "verdict",
        F.when(F.col("src_pos") == F.col("accepted_pos"), "accepted")
        .when(F.col("anomaly") == F.col("accepted_anomaly"), "repeat")
        .otherwise("revision"),
    )
    return stack(
        [
            classified,
            _use_numeric_columns(rejects).withColumnRenamed("reason", "verdict"),
        ]
    ).select("src_pos", "year", "anomaly", "verdict", "accepted_pos")


def _yearly_series(records: DataFrame) -> DataFrame:
    """Return the first valid anomaly for each region and year.

    Years have four digits, so each region's series is small enough for one window partition.
    """
    valid = _use_numeric_columns(validate_numeric_fields(records)).dropna(
        subset=["year", "anomaly"]
    )
    return first_per_region_year(valid)


def decade_means(records: DataFrame) -> DataFrame:
    """Compute the mean anomaly, warmest year and previous decade's mean per region and decade."""
    year = F.col("year")
    decades = (
        _yearly_series(records)
        .groupBy("region", (year - year % 10).alias("decade"))
        .agg(
            F.count("*").alias("year_count"),
            F.avg("anomaly").alias("mean_anomaly"),
            F.max_by(year, F.struct("anomaly", year)).alias("warmest_year"),
        )
    )
    previous_decade_window = (
        Window.partitionBy("region").orderBy("decade").rangeBetween(-10, -10)
    )
    return decades.withColumn(
        "previous_mean", F.max("mean_anomaly").over(previous_decade_window)
    )


def warming_trends(records: DataFrame, min_years: int = 3) -> DataFrame:
    """Fit a least-squares regression of anomaly on year per region and predict the next year."""
    year = F.col("year")
    anomaly = F.col("anomaly")
    region_window = Window.partitionBy("region")
    regression_columns = {
        "slope": F.regr_slope(anomaly, year).over(region_window),
        "mean_year": F.avg(year).over(region_window),
        "mean_anomaly": F.avg(anomaly).over(region_window),
    }

    def predict(target_year: Column) -> Column:
        return F.col("mean_anomaly") + F.col("slope") * (
            target_year - F.col("mean_year")
        )

    return (
        _yearly_series(records)
        .withColumns(regression_columns)
        .groupBy("region")
        .agg(
            F.count("*").alias("year_count"),
            F.max(year).alias("last_year"),
            (F.max("slope") * 10).alias("slope_per_decade"),
            F.max_by(predict(year + 1), year).alias("next_anomaly"),
            F.sqrt(F.avg((anomaly - predict(year)) ** 2)).alias("rmse"),
        )
        .where(F.col("year_count") >= min_years)
    )
