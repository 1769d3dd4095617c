"""Migrate the flat ``species`` and ``climate`` tables to dimension tables and surrogate keys.

Dimensions are append-only and written first; each fact table is then replaced in a single step.
The migration is therefore idempotent and safe to rerun after an interruption. Later loads write in
the same order, so an interruption never leaves a key without its dimension row.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wildclime.operators.dimensions import decode, encode, labels_for, seed_dimension
from wildclime.operators.joins import stack
from wildclime.operators.loading import Candidates, LoadResult, append_numbered
from wildclime.operators.numbering import Numbered
from wildclime.plans import reports
from wildclime.schemas import (
    CATEGORY_LABELS,
    CLIMATE,
    NORMALIZED_CLIMATE,
    NORMALIZED_SPECIES,
    LEGACY_SPECIES,
    REGION_LABELS,
    SPECIES,
    SPECIES_NAMES,
    TREND_LABELS,
    WEATHER,
    WEATHER_DETAILS,
    Table,
)
from wildclime.scratch import materialize_with_pruning_filter
from wildclime.session import run_concurrently
from wildclime.store import Store
from wildclime.vocabulary import RECENT_YEAR, REGIONS

SPECIES_DIMENSIONS = {
    "species_name_key": SPECIES_NAMES,
    "population_status_key": TREND_LABELS,
    "red_list_key": CATEGORY_LABELS,
}
_UNSEEN_KEY = -1


@dataclass(frozen=True)
class FactTable:
    """A fact table that supports appends in either its ``flat`` or normalized (``keyed``) schema.

    ``dimensions`` maps foreign key columns to their dimension tables. The first one is part of the
    natural key.
    """

    flat: Table
    keyed: Table
    dimensions: Mapping[str, Table]

    def is_keyed(self, store: Store) -> bool:
        return store.exists(self.flat) and set(self.dimensions) <= set(
            store.columns(self.flat)
        )

    def as_stored(self, store: Store) -> Table:
        return self.keyed if self.is_keyed(store) else self.flat

    def absent(
        self, store: Store, candidates: Candidates, natural_key: Sequence[str]
    ) -> DataFrame:
        """Return the flat candidates that are not in the table yet.

        For a normalized table, the candidates are encoded so that stored facts need no decoding.
        """
        if not self.is_keyed(store):
            return candidates.absent_from(store, self.flat, natural_key)
        key, dimension = next(iter(self.dimensions.items()))
        label = dimension.columns[1]
        rows = encode(
            candidates.rows, candidates.concerned(store, dimension, [label]), label, key
        )
        placeholder_key = F.when(F.col(label).isNotNull(), _UNSEEN_KEY)
        rows = rows.withColumn(key, F.coalesce(key, placeholder_key))
        rows, pruning_filter = materialize_with_pruning_filter(rows, key, probe=True)
        join_keys = [key if column == label else column for column in natural_key]
        encoded = replace(candidates, rows=rows, span=pruning_filter)
        return encoded.absent_from(store, self.keyed, join_keys).drop(key)

    def append(self, store: Store, batch: Numbered, rows_read: int) -> LoadResult:
        """Append flat rows that have already been assigned ids."""
        if batch.count and self.is_keyed(store):
            batch = replace(batch, rows=self.encode(store, batch.rows))
        return append_numbered(store, self.as_stored(store), batch, rows_read)

    def decoded(self, store: Store) -> DataFrame:
        """Read the table (empty if missing), joining in the dimension labels if it is normalized."""
        rows = store.read_or_empty(self.as_stored(store))
        for key in self.dimensions if self.is_keyed(store) else ():
            rows = decode(rows, store.read(self.dimensions[key]), key, "left")
        return rows

    def encode(self, store: Store, rows: DataFrame, position: str = "id") -> DataFrame:
        """Add dimension keys to flat rows, first inserting any new labels in ``position`` order."""
        extend_dimension = partial(labels_for, store, rows=rows, position=position)
        tasks = (
            partial(extend_dimension, dimension)
            for dimension in self.dimensions.values()
        )
        for key, labels in zip(self.dimensions, run_concurrently(store.spark, *tasks)):
            rows = encode(rows, labels, labels.columns[1], key)
        return rows


SPECIES_FACT_TABLE = FactTable(SPECIES, NORMALIZED_SPECIES, SPECIES_DIMENSIONS)
CLIMATE_FACT_TABLE = FactTable(CLIMATE, NORMALIZED_CLIMATE, {"geo_key": REGION_LABELS})


def read_flat_species(store: Store) -> DataFrame:
    """Read all species rows in the flat schema from a flat, normalized or legacy table."""
    if SPECIES_FACT_TABLE.is_keyed(store):
        return SPECIES.conform(read_decoded_species(store, how="left"))
    if set(store.columns(SPECIES)) == set(LEGACY_SPECIES.columns):
        return LEGACY_SPECIES.conform(store.read(LEGACY_SPECIES)).toDF(*SPECIES.columns)
    return store.read(SPECIES)


def read_flat_climate(store: Store) -> DataFrame:
    """Read all climate rows in the flat schema from a flat or normalized table."""
    if CLIMATE_FACT_TABLE.is_keyed(store):
        return CLIMATE.conform(read_decoded_climate(store))
    return store.read(CLIMATE)


def normalize_species(store: Store) -> bool:
    """Normalize ``species`` from its flat or legacy schema. Return False if already normalized."""
    if SPECIES_FACT_TABLE.is_keyed(store):
        return False
    store.replace(
        NORMALIZED_SPECIES, SPECIES_FACT_TABLE.encode(store, read_flat_species(store))
    )
    return True


def normalize_climate(store: Store) -> bool:
    """Normalize ``climate``, assigning the first keys to the standard regions.

    Returns False if the table is already normalized.
    """
    if CLIMATE_FACT_TABLE.is_keyed(store):
        return False
    rows = store.read(CLIMATE)
    seed_dimension(store, REGION_LABELS, REGIONS, start=1)
    store.replace(NORMALIZED_CLIMATE, CLIMATE_FACT_TABLE.encode(store, rows))
    return True


def normalize(store: Store) -> bool:
    """Normalize ``species`` and ``climate``. Return False if both are already normalized."""
    tasks = partial(normalize_species, store), partial(normalize_climate, store)
    return any(run_concurrently(store.spark, *tasks))


def read_decoded_species(
    store: Store,
    keys: tuple[str, ...] = tuple(SPECIES_DIMENSIONS),
    how: str = "inner",
    prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Read normalized species rows joined to the dimension labels for ``keys``.

    The default inner join drops rows missing any of those labels. ``prepare`` is applied before
    the joins, while the rows are still narrow.
    """
    rows = prepare(store.read(NORMALIZED_SPECIES))
    for key in keys:
        rows = decode(rows, store.read(SPECIES_DIMENSIONS[key]), key, how)
    return rows


def read_decoded_climate(store: Store) -> DataFrame:
    return decode(store.read(NORMALIZED_CLIMATE), store.read(REGION_LABELS), "geo_key")


def migrate_and_verify(store: Store, sample_size: int = 5) -> DataFrame:
    """Migrate the store, then return each table's columns, row counts and first decoded rows."""
    normalize(store)

    def sample_table(table: Table, decoded: DataFrame) -> DataFrame:
        table_metadata = {
            "table_name": F.lit(table.name),
            "column_names": F.lit(",".join(store.columns(table))),
            "total_rows": store.read(table).agg(F.count("*")).scalar(),
            "decoded_rows": decoded.agg(F.count("*")).scalar(),
        }
        return decoded.orderBy("id").limit(sample_size).withColumns(table_metadata)

    species = sample_table(NORMALIZED_SPECIES, read_decoded_species(store))
    climate = sample_table(NORMALIZED_CLIMATE, read_decoded_climate(store))
    return stack([species, climate]).select(
        "table_name",
        "id",
        "location_id",
        "common_name",
        "population_status",
        "red_list_category",
        "region",
        "year",
        "temp_anomaly",
        "column_names",
        "total_rows",
        "decoded_rows",
    )


def table_sizes(store: Store) -> DataFrame:
    """Count the total rows and the rows with a null label or key in each normalized table."""
    nullable = {
        table: table.columns[1:]
        for table in (*SPECIES_DIMENSIONS.values(), REGION_LABELS)
    }
    nullable |= {
        NORMALIZED_SPECIES: list(SPECIES_DIMENSIONS),
        NORMALIZED_CLIMATE: ["geo_key"],
    }
    return stack(
        store.read(table).agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.expr(" OR ".join(f"{c} IS NULL" for c in columns))).alias(
                "null_rows"
            ),
        )
        for table, columns in nullable.items()
    )


def latest_weather(store: Store, limit: int | None = None) -> DataFrame:
    """Run `reports.latest_weather` on a normalized store, excluding rows without a category."""
    species = read_decoded_species(store, ("red_list_key", "species_name_key"))
    return reports.latest_weather(species, store.read(WEATHER), limit)


def location_stats(store: Store, start_year: int = RECENT_YEAR) -> DataFrame:
    """Run `reports.location_stats` on a normalized store, counting keys instead of names."""
    species = store.read(NORMALIZED_SPECIES).withColumnRenamed(
        "species_name_key", "common_name"
    )
    return reports.location_stats(
        store.read(WEATHER),
        store.read(WEATHER_DETAILS),
        species,
        store.read(NORMALIZED_CLIMATE),
        start_year,
    )
