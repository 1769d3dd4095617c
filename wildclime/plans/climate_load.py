"""Load regional anomalies into ``climate``, one row per region, year and member location."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wildclime.operators.capping import scan_until_filled
from wildclime.operators.joins import null_safe_join
from wildclime.operators.loading import Candidates, LoadResult, with_new_ids
from wildclime.operators.numbering import Numbered, limit_with_ties
from wildclime.plans.anomalies import first_per_region_year, valid_anomalies
from wildclime.plans.geography import Geography
from wildclime.plans.normalization import CLIMATE_FACT_TABLE
from wildclime.schemas import CLIMATE
from wildclime.session import in_background
from wildclime.store import Store
from wildclime.vocabulary import RECENT_YEAR

CLIMATE_KEY = ["region", "year", "location_id"]

_LOAD_ORDER = ["src_pos", "member_pos", "location_id"]


def climate_candidates(
    store: Store, records: DataFrame, geography: Geography, *, strict: bool = False
) -> Candidates:
    """Deduplicate valid anomalies by region and year, then fan out to each region's locations."""
    with in_background(store.spark):
        anomalies = first_per_region_year(
            valid_anomalies(store, records, strict=strict)
        )
        anomalies = anomalies.withColumnRenamed("anomaly", "temp_anomaly")
        location_anomalies = null_safe_join(
            anomalies, geography.members_of("region"), ["region"]
        )
        return Candidates.of(location_anomalies, records, CLIMATE)


def new_climate(
    store: Store, candidates: Candidates, cap: int | None = None
) -> Numbered:
    """Assign ids to candidates not yet in ``climate``, through the record that reaches ``cap``."""
    new_rows = limit_with_ties(
        CLIMATE_FACT_TABLE.absent(store, candidates, CLIMATE_KEY), ["src_pos"], cap
    )
    return with_new_ids(
        store, CLIMATE_FACT_TABLE.as_stored(store), new_rows, _LOAD_ORDER
    )


def append_climate(
    store: Store, candidates: Candidates, cap: int | None = None
) -> LoadResult:
    """Append new rows. ``cap`` is a soft limit: the last record is loaded for all its locations."""
    return CLIMATE_FACT_TABLE.append(
        store, new_climate(store, candidates, cap), candidates.rows_read
    )


def load_climate(
    store: Store,
    records: DataFrame,
    geography: Geography,
    *,
    cap: int | None = None,
    strict: bool = False,
) -> LoadResult:
    """Load anomalies into a flat or normalized store without updating or duplicating stored rows.

    A capped run validates only as many records as it needs to reach ``cap``.
    """

    def prepare_batch(prefix: DataFrame) -> tuple[tuple[Numbered, int], int]:
        candidates = climate_candidates(store, prefix, geography, strict=strict)
        new_rows = new_climate(store, candidates, cap)
        return (new_rows, candidates.rows_read), new_rows.count

    return CLIMATE_FACT_TABLE.append(
        store, *scan_until_filled(records, "src_pos", cap, prepare_batch)
    )


def summarize_load_impact(
    climate: DataFrame, load_result: LoadResult, min_year: int = RECENT_YEAR
) -> DataFrame:
    """Return each location's added row count and mean recent anomaly before and after a load."""
    is_added = load_result.added(F.col("id"))
    recent_anomaly = F.when(F.col("year") >= min_year, F.col("temp_anomaly"))
    return climate.groupBy("location_id").agg(
        F.count_if(is_added).alias("rows_added"),
        F.avg(F.when(~is_added, recent_anomaly)).alias("anomaly_before"),
        F.avg(recent_anomaly).alias("anomaly_after"),
    )
