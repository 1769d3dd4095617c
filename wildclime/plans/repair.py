"""Repair integrity audit violations by archiving invalid rows and standardizing labels.

Rows are archived before they are deleted, so an interrupted repair loses no data and can be
completed by rerunning it.
"""

from collections.abc import Sequence
from functools import partial
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wildclime.functions.text import strip
from wildclime.operators.joins import null_safe_join, stack
from wildclime.operators.loading import append_missing_rows
from wildclime.operators.merging import replace_rows
from wildclime.plans.climate_load import CLIMATE_KEY
from wildclime.plans.normalization import CLIMATE_FACT_TABLE, SPECIES_FACT_TABLE
from wildclime.plans.species_load import SPECIES_KEY
from wildclime.schemas import ARCHIVES, DAY_KEY, WEATHER, WEATHER_DETAILS, Table
from wildclime.scratch import materialize_with_metrics
from wildclime.session import run_concurrently
from wildclime.store import Store
from wildclime.vocabulary import CATEGORIES, TRENDS

_LABELS = {"population_status": TRENDS, "red_list_category": CATEGORIES}


def repair_city_store(store: Store, locations: DataFrame) -> DataFrame:
    """Repair the four tables, flat or normalized, and return the archived and relabelled rows.

    A row's ``action`` is the first of these that applies:

    - 'unknown_location': its location is not in ``locations``.
    - 'repeat': it duplicates the key of a row with a lower id. Keys containing a null never match.
    - 'orphan': it is a details row with no matching weather row.
    - 'relabelled': a label differs from a standard one only in ASCII case or surrounding whitespace.

    The result includes all archived rows, including those from earlier runs, and the rows
    relabelled in this run.
    """
    known = locations.select("location_id").distinct().withColumn("known", F.lit(True))
    weather = store.read_or_empty(WEATHER)
    weather_keys = weather.select(*DAY_KEY).distinct().withColumn("paired", F.lit(True))
    details = null_safe_join(
        store.read_or_empty(WEATHER_DETAILS), weather_keys, DAY_KEY, "left"
    )
    orphan_action = F.when(F.isnull("paired"), "orphan")
    climate = CLIMATE_FACT_TABLE.decoded(store)
    deletions = {
        WEATHER: _find_invalid_rows(weather, WEATHER.id_column, DAY_KEY, known),
        WEATHER_DETAILS: _find_invalid_rows(
            details, "id", DAY_KEY, known, orphan_action
        ),
        CLIMATE_FACT_TABLE.as_stored(store): _find_invalid_rows(
            climate, "id", CLIMATE_KEY, known
        ),
    }
    relabelled, *_ = run_concurrently(
        store.spark,
        partial(_repair_species, store, known),
        *(
            partial(_archive_and_delete, store, *deletion)
            for deletion in deletions.items()
        ),
    )
    archived = (
        _to_repair_report(store.read_or_empty(archive), name)
        for name, archive in ARCHIVES.items()
    )
    return stack(
        [
            *archived,
            _to_repair_report(relabelled, SPECIES_FACT_TABLE.flat.name, *_LABELS),
        ]
    )


def standardize_label(label: Column, standard_labels: Sequence[str]) -> Column:
    """Return the matching standard label, or ``label`` unchanged if none matches.

    Matching ignores ASCII case and surrounding whitespace.
    """
    normalized = F.translate(strip(label), ascii_uppercase, ascii_lowercase)
    position = F.array_position(
        F.lit([name.lower() for name in standard_labels]), normalized
    ).cast("int")
    return F.coalesce(F.get(F.lit(list(standard_labels)), position - 1), label)


def _find_invalid_rows(
    rows: DataFrame,
    id_column: str,
    key_columns: Sequence[str],
    known: DataFrame,
    *extra_actions: Column
) -> DataFrame:
    """Return invalid rows with their ``action``. Only duplicate keys are joined back to the table."""
    duplicate_keys = (
        rows.dropna(subset=list(key_columns))
        .groupBy(*key_columns)
        .agg(F.min(id_column).alias("first_id"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    action = F.coalesce(
        F.when(F.isnull("known"), "unknown_location"),
        F.when(F.col(id_column) > F.col("first_id"), "repeat"),
        *extra_actions,
    )
    joined = null_safe_join(
        null_safe_join(rows, known, ["location_id"], "left"),
        duplicate_keys,
        key_columns,
        "left",
    )
    return joined.select(*rows.columns, action.alias("action")).where(
        F.isnotnull("action")
    )


def _archive_and_delete(store: Store, table: Table, invalid_rows: DataFrame) -> None:
    invalid_rows, metrics = materialize_with_metrics(invalid_rows, count=F.count("*"))
    if metrics["count"]:
        append_missing_rows(store, ARCHIVES[table.name], invalid_rows)
        replace_rows(store, table, invalid_rows, table.empty(store.spark))


def _repair_species(store: Store, known: DataFrame) -> DataFrame:
    """Delete and relabel rows in a single rewrite, then return the relabelled rows as stored."""
    table = SPECIES_FACT_TABLE.as_stored(store)
    is_relabelled = F.col("action") == "relabelled"
    standardized = {
        name: standardize_label(F.col(name), labels) for name, labels in _LABELS.items()
    }
    relabel_action = F.when(
        F.array(*standardized.values()) != F.array(*standardized), "relabelled"
    )
    invalid_rows, metrics = materialize_with_metrics(
        _find_invalid_rows(
            SPECIES_FACT_TABLE.decoded(store), "id", SPECIES_KEY, known, relabel_action
        ),
        count=F.count("*"),
    )
    if metrics["count"]:
        append_missing_rows(
            store, ARCHIVES[table.name], invalid_rows.where(~is_relabelled)
        )
        corrected = SPECIES_FACT_TABLE.flat.conform(
            invalid_rows.where(is_relabelled).withColumns(standardized)
        )
        if SPECIES_FACT_TABLE.is_keyed(store):
            corrected = SPECIES_FACT_TABLE.encode(store, corrected)
        replace_rows(store, table, invalid_rows, corrected)
    return SPECIES_FACT_TABLE.decoded(store).join(
        invalid_rows.where(is_relabelled).select("id", "action"), "id"
    )


def _to_repair_report(
    rows: DataFrame, table_name: str, *label_columns: str
) -> DataFrame:
    row_id = F.col(rows.columns[0]).alias("id")
    table = F.lit(table_name).alias("table_name")
    return rows.select(table, row_id, "location_id", "action", *label_columns)
