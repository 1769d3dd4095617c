"""Test the shuffle volume of species loads and merges, using synthetic listings."""

import pytest

from tests.support import collect_sorted, collect_stage_metrics
from wildclime import schemas
from wildclime.operators import joins
from wildclime.operators.loading import append_missing_rows
from wildclime.plans import normalization, species_load
from wildclime.plans.geography import Geography

NAMES, PLACES = 100, 100
NUM_ROWS = NAMES * PLACES


@pytest.fixture(scope="module")
def geography(frame):
    cities = [f"City {n}" for n in range(PLACES)]
    locations_df = frame(
        schemas.LOCATIONS, [(n, f"k{n}", city) for n, city in enumerate(cities)]
    )
    areas = [("Global", "scope", cities), ("Coast", "scope", cities[:30])]
    return Geography(frame(schemas.AREA_CITIES, areas), locations_df)


@pytest.fixture
def filled(spark, store, configure):
    """Populate the store with every (name, location) pair and disable automatic broadcast joins."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    column_exprs = [f"'name ' || (id div {PLACES})", "null", "null", f"id % {PLACES}"]
    df = spark.range(NUM_ROWS, numPartitions=2).selectExpr("id", *column_exprs)
    store.append(schemas.SPECIES, df.toDF(*schemas.SPECIES.columns))
    return store


@pytest.fixture
def listings(frame):
    """Return all stored names unchanged, then one update and one insert in the Coast scope."""
    rows = [(n, "", f"name {n}", None, None, "Global") for n in range(NAMES)]
    rows += [
        (500, "", "name 7", "Stable", None, "Coast"),
        (501, "", "new", None, None, "Coast"),
    ]
    return frame(schemas.SPECIES_RECORDS, rows)


@pytest.mark.parametrize(
    "broadcast_ids, keyed", [(10, False), (2_000_000, False), (10, True)]
)
def test_merge_shuffles_rows_once_to_compare_and_once_to_write(
    spark, filled, listings, geography, monkeypatch, broadcast_ids, keyed
):
    monkeypatch.setattr(joins, "_BROADCAST_HASHES", broadcast_ids)
    if keyed:
        normalization.normalize_species(filled)

    def merge():
        result = species_load.apply_assessments(filled, listings, geography)
        merged_df = result.with_actions(filled.read(result.table))
        actions = ["updated" if 700 <= n < 730 else "kept" for n in range(NUM_ROWS)]
        assert sorted(collect_sorted(merged_df, "id", "action")) == list(
            enumerate(actions + ["inserted"] * 30)
        )

    # Without broadcasts, incoming rows are also shuffled to join the two dimensions with labels.
    encoding_overhead = 2 * NUM_ROWS if keyed else 0
    assert (
        sum(collect_stage_metrics(spark, merge, "shuffleWriteRecords"))
        < 3.5 * NUM_ROWS + encoding_overhead
    )


def test_collecting_merge_changes_does_not_shuffle_unchanged_keys(
    spark, filled, listings, geography
):
    changes_df = species_load.merge_assessments(filled, listings, geography)
    assert (
        sum(collect_stage_metrics(spark, changes_df.collect, "shuffleWriteRecords"))
        <= 30
    )
    actions = {"name 7": "updated", "new": "inserted"}
    expected = [
        (name, n, action) for name, action in actions.items() for n in range(30)
    ]
    assert (
        sorted(collect_sorted(changes_df, "common_name", "location_id", "action"))
        == expected
    )


def test_new_rows_are_numbered_without_recomputing_join(
    spark, filled, listings, geography
):
    candidates = species_load.species_candidates(filled, listings, geography)

    def number_new_rows():
        assert species_load.new_species(filled, candidates).count == 30

    assert (
        sum(collect_stage_metrics(spark, number_new_rows, "shuffleReadRecords"))
        < 2.5 * NUM_ROWS
    )


def test_rows_at_new_positions_are_appended_without_join(spark, filled):
    existing_df = filled.read(schemas.SPECIES)
    new_df = existing_df.withColumn("id", existing_df.id + NUM_ROWS)

    def append_rows():
        append_missing_rows(filled, schemas.SPECIES, new_df)

    assert (
        sum(collect_stage_metrics(spark, append_rows, "shuffleWriteRecords"))
        == NUM_ROWS
    )
    append_rows()
    assert filled.read(schemas.SPECIES).count() == 2 * NUM_ROWS
