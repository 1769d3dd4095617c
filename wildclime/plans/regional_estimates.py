"""Approximate regional statistics using sketches whose size is bounded regardless of row count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wildclime.operators.joins import null_safe_join
from wildclime.schemas import Table
from wildclime.store import Store

SPECIES_SKETCHES = Table("species_sketches", location_id="bigint", sketch="binary")
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def store_species_sketches(
    store: Store, species: DataFrame, precision: int = 14
) -> None:
    """Store a HyperLogLog sketch of each location's common names.

    At the default precision, a sketch takes up to 16 KB and has about 0.8% error.
    """
    named_species = species.where(F.isnotnull("common_name"))
    # Hash each name first, because the sketch skips empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("common_name"), precision)
    store.replace(
        SPECIES_SKETCHES,
        named_species.groupBy("location_id").agg(sketch.alias("sketch")),
    )


def species_per_region(store: Store, location_regions: DataFrame) -> DataFrame:
    """Estimate distinct species per region for any ``location_id`` to ``region`` mapping."""
    estimate = F.hll_sketch_estimate(
        F.hll_union_agg("sketch", allowDifferentLgConfigK=True)
    )
    sketches = null_safe_join(
        location_regions, store.read(SPECIES_SKETCHES), ["location_id"], "left"
    )
    return sketches.groupBy("region").agg(
        F.count("*").alias("location_count"), estimate.alias("species_estimate")
    )


def monthly_temperature_quantiles(
    weather: DataFrame, location_regions: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate the temperature `QUANTILES` per region and month.

    The relative rank error is at most ``1 / accuracy``.
    """
    readings = null_safe_join(
        weather.where(F.isnotnull("temperature")), location_regions, ["location_id"]
    )
    quantiles = F.percentile_approx("temperature", list(QUANTILES.values()), accuracy)
    return readings.groupBy(
        "region", F.trunc("date", "month").alias("month_start")
    ).agg(
        F.count("*").alias("value_count"),
        *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
    )
