"""Idempotency and recovery tests for repairs, replays and merges on flat and normalized stores."""

import pytest

from tests.support import (
    FailingStore,
    Interrupted,
    get_data_file_sizes,
    march,
    collect_sorted,
)
from wildclime import schemas
from wildclime.plans import normalization, species_load
from wildclime.plans.geography import Geography
from wildclime.plans.normalization import read_flat_climate, read_flat_species
from wildclime.plans.repair import repair_city_store
from wildclime.schemas import (
    ARCHIVES,
    CLIMATE,
    REJECTED_LISTINGS,
    SPECIES,
    WEATHER,
    WEATHER_DETAILS,
)

VALID_ROWS = {
    WEATHER: [(1, 1, march(1), 1.0, 50.0, 0.0)],
    WEATHER_DETAILS: [(1, 1, march(1), 1.0)],
    SPECIES: [(1, None, "Stable", None, 1), (2, None, "UnKnown", "extinct?", 1)],
    CLIMATE: [(1, "globe", 2020, 1.0, 1), (2, "Globe", 2020, None, 1)],
}
INVALID_ROWS = {
    WEATHER: [(2, 1, march(1), 2.0, 50.0, 0.0, "repeat")],
    WEATHER_DETAILS: [
        (2, 1, march(2), 2.0, "orphan"),
        (3, 1, march(2), None, "repeat"),
    ],
    SPECIES: [
        (4, "", "STABLE", None, 1, "repeat"),
        (5, "", "stable", None, 9, "unknown_location"),
    ],
    CLIMATE: [
        (3, "globe", 2020, 2.0, 1, "repeat"),
        (4, "globe", 2020, 1.0, 9, "unknown_location"),
    ],
}


@pytest.fixture(scope="module")
def geography(frame):
    locations_df = frame(schemas.LOCATIONS, [(1, "k1", "Lima"), (2, "k2", "Quito")])
    areas_df = frame(schemas.AREA_CITIES, [("Andes", "scope", ["Quito", "Lima"])])
    return Geography(areas_df, locations_df).prepared()


@pytest.mark.parametrize("keyed, fatal_table", [(False, SPECIES), (True, WEATHER)])
def test_repair_recovers_without_data_loss_and_is_idempotent(
    store, frame, geography, keyed, fatal_table
):
    for table, rows in VALID_ROWS.items():
        store.append(
            table, frame(table, rows + [row[:-1] for row in INVALID_ROWS[table]])
        )
    store.append(SPECIES, frame(SPECIES, [(3, "", None, " least CONCERN\n", 1)]))
    if keyed:
        normalization.normalize(store)
    with pytest.raises(Interrupted):
        repair_city_store(FailingStore(store, fatal_table), geography.locations)
    report_rows = collect_sorted(repair_city_store(store, geography.locations))
    assert (
        keyed or ("species", 3, 1, "relabelled", None, "Least Concern") in report_rows
    )
    assert len([row for row in report_rows if row[3] != "relabelled"]) == sum(
        map(len, INVALID_ROWS.values())
    )

    file_sizes = get_data_file_sizes(store)
    repair_city_store(store, geography.locations)
    assert get_data_file_sizes(store) == file_sizes
    assert collect_sorted(read_flat_species(store)) == [
        *VALID_ROWS[SPECIES],
        (3, "", None, "Least Concern", 1),
    ]
    assert collect_sorted(read_flat_climate(store)) == VALID_ROWS[CLIMATE]
    assert all(
        collect_sorted(store.read(table)) == VALID_ROWS[table]
        for table in (WEATHER, WEATHER_DETAILS)
    )
    assert all(
        collect_sorted(store.read(ARCHIVES[table.name])) == rows
        for table, rows in INVALID_ROWS.items()
    )


@pytest.mark.parametrize("keyed, stops", [(False, True), (True, False)])
def test_replay_leaves_only_unresolved_listings_in_quarantine(
    store, frame, geography, keyed, stops
):
    store.ensure(SPECIES)
    if keyed:
        normalization.normalize_species(store)
    scopes = [
        (1, "Wren", "Andees"),
        (1, "Lark", "Lyma"),
        (2, "Wren", "Lima"),
        (3, "Auk", "Oslo"),
    ]
    rows = [
        (pos, "", name, None, scope, scope)
        for pos, name, scope in [*scopes, (4, "Owl", None)]
    ]
    species_load.load_species(store, frame(schemas.SPECIES_RECORDS, rows), geography)
    unnamed_row = (5, "", "", None, None, "Lyma", "no_name")
    store.append(REJECTED_LISTINGS, frame(REJECTED_LISTINGS, [unnamed_row]))
    corrections = [
        ("Andees", "Andes"),
        ("Lyma", "Quito"),
        ("Lyma", "Lima"),
        ("Oslo", "Moss"),
        (None, ""),
    ]
    corrections_df = frame("scope string, corrected_scope string", corrections)

    if stops:
        with pytest.raises(Interrupted):
            failing_store = FailingStore(store, REJECTED_LISTINGS)
            species_load.replay_quarantine(failing_store, corrections_df, geography)
    report_df = species_load.replay_quarantine(store, corrections_df, geography)
    expected_outcome = (0, "known") if stops else (1, "stored")
    assert collect_sorted(
        report_df, "scope", "location_count", "rows_stored", "outcome"
    ) == [
        ("Andees", 2, *expected_outcome),
        ("Lyma", 1, *expected_outcome),
        ("Oslo", 0, 0, "quarantined"),
        (None, 0, 0, "quarantined"),
    ]
    file_sizes = get_data_file_sizes(store)
    species_load.replay_quarantine(store, corrections_df, geography)
    assert get_data_file_sizes(store) == file_sizes
    stored_rows = collect_sorted(
        read_flat_species(store), "common_name", "location_id", "red_list_category"
    )
    assert stored_rows == [
        ("Lark", 1, "Lyma"),
        ("Wren", 1, "Lima"),
        ("Wren", 2, "Andees"),
    ]
    unmatched_rows = [(*row, "no_location") for row in rows[3:]]
    assert collect_sorted(store.read(REJECTED_LISTINGS)) == [
        *unmatched_rows,
        unnamed_row,
    ]


def test_interrupted_merge_preserves_referential_integrity(store, frame, geography):
    existing_rows = [(1, "Wren", "Stable", None, 1)]
    store.append(SPECIES, frame(SPECIES, existing_rows))
    normalization.normalize_species(store)
    rows = [
        (1, "", "Lark", "first", None, "Quito"),
        (2, "", "Wren", "second", "Extinct", "Lima"),
    ]
    listings_df = frame(schemas.SPECIES_RECORDS, rows)
    for fatal_table in (schemas.TREND_LABELS, SPECIES):
        with pytest.raises(Interrupted):
            species_load.apply_assessments(
                FailingStore(store, fatal_table), listings_df, geography
            )
        assert collect_sorted(read_flat_species(store)) == existing_rows
    changes_df = species_load.merge_assessments(store, listings_df, geography)
    assert collect_sorted(changes_df, "common_name", "action") == [
        ("Lark", "inserted"),
        ("Wren", "updated"),
    ]
    assert collect_sorted(store.read(schemas.NORMALIZED_SPECIES)) == [
        (1, 1, 3, 2, 1),
        (2, 2, 2, None, 2),
    ]
