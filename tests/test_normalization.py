"""Tests that the migration is lossless for both species schemas, wherever it is interrupted."""

import pytest

from tests import odd_tables
from tests.support import FailingStore, Interrupted, collect_sorted
from wildclime import DataFolder, Store, schemas
from wildclime.plans import normalization
from wildclime.plans.climate_load import load_climate
from wildclime.plans.geography import Geography
from wildclime.plans.species_load import load_species


@pytest.mark.parametrize(
    "shape, fatal_table, after_writing",
    [
        (schemas.SPECIES, schemas.SPECIES_NAMES, True),
        (schemas.LEGACY_SPECIES, schemas.NORMALIZED_SPECIES, False),
        (schemas.LEGACY_SPECIES, schemas.NORMALIZED_CLIMATE, False),
    ],
)
def test_retry_completes_interrupted_migration(
    store, frame, shape, fatal_table, after_writing
):
    store.append(shape, frame(shape, odd_tables.SPECIES))
    store.append(schemas.CLIMATE, frame(schemas.CLIMATE, odd_tables.CLIMATE))
    with pytest.raises(Interrupted):
        normalization.normalize(FailingStore(store, fatal_table, after_writing))

    assert normalization.normalize(store)
    assert not normalization.normalize(store)
    assert collect_sorted(normalization.read_flat_species(store)) == odd_tables.SPECIES
    assert collect_sorted(normalization.read_flat_climate(store)) == odd_tables.CLIMATE
    sizes = collect_sorted(normalization.table_sizes(store))
    assert sizes == [
        ("climate", 5, 0),
        ("population_status", 6, 1),
        ("red_list_cat", 6, 1),
        ("regions", 6, 0),
        ("species", 10, 3),
        ("species_names", 7, 1),
    ]
    assert store.table_names() == [name for name, *_ in sizes]


def test_loading_before_or_after_migration_produces_identical_tables(
    spark, odd_dir, tmp_path
):
    data = DataFolder(spark, odd_dir)
    load_first_store, migrate_first_store = (
        Store(spark, str(tmp_path / name)) for name in ("before", "after")
    )
    for store in (load_first_store, migrate_first_store):
        for table in (schemas.SPECIES, schemas.CLIMATE):
            store.append(table, data.read(table))

    def load(store):
        species_result = load_species(
            store, data.read(schemas.SPECIES_RECORDS), Geography.of(data)
        )
        climate_result = load_climate(
            store, data.read(schemas.ANOMALY_RECORDS), Geography.of(data)
        )
        return species_result.rows_stored, climate_result.rows_stored

    insert_counts = load(load_first_store)
    normalization.normalize(load_first_store)
    normalization.normalize(migrate_first_store)
    with pytest.raises(Interrupted):
        load(FailingStore(migrate_first_store, schemas.NORMALIZED_SPECIES))
    assert (
        all(insert_counts)
        and load(migrate_first_store) == insert_counts
        and load(migrate_first_store) == (0, 0)
    )
    for fact_table in (
        normalization.SPECIES_FACT_TABLE,
        normalization.CLIMATE_FACT_TABLE,
    ):
        for table in (fact_table.keyed, *fact_table.dimensions.values()):
            assert collect_sorted(migrate_first_store.read(table)) == collect_sorted(
                load_first_store.read(table)
            )
