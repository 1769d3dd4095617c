"""Convert captured pages and single-document snapshots to JSON Lines snapshots."""

from pyspark.sql import DataFrame

from wildclime.operators.loading import quarantine
from wildclime.operators.numbering import number_rows
from wildclime.schemas import (
    ANOMALY_FILE_LINES,
    REJECTED_ANOMALY_ENTRIES,
    REJECTED_CARDS,
    REJECTED_SPECIES_FILES,
    REJECTED_TABLE_ROWS,
    SPECIES_FILE_LINES,
    SPECIES_RECORDS,
    Table,
)
from wildclime.session import in_background
from wildclime.sinks import write_json_lines
from wildclime.sources import snapshots
from wildclime.sources.pages import (
    parse_anomaly_table_rows,
    small_page_batches,
    parse_species_cards,
)
from wildclime.store import Store

ANOMALY_SNAPSHOT = Table(
    "anomaly_snapshot",
    src_pos="bigint",
    page_id="bigint",
    row_pos="int",
    region="string",
    year="string",
    anomaly="string",
)


def _quarantine_parse_errors(
    store: Store, reject_table: Table, parsed: DataFrame
) -> DataFrame:
    return quarantine(store, reject_table, parsed.withColumnRenamed("error", "reason"))


def _publish_snapshot(rows: DataFrame, output_dir: str, table: Table) -> DataFrame:
    write_json_lines(rows, output_dir, table)
    return snapshots.read_json_lines(rows.sparkSession, output_dir, table)


def scrape_anomalies(store: Store, pages: DataFrame, output_dir: str) -> DataFrame:
    """Write the pages' complete table rows to a snapshot in source order and read it back."""
    with in_background(store.spark):
        with small_page_batches(pages.sparkSession):
            rows = _quarantine_parse_errors(
                store, REJECTED_TABLE_ROWS, parse_anomaly_table_rows(pages)
            )
        numbered = number_rows(rows, ["page_id", "row_pos"], "src_pos", start=0)
        return _publish_snapshot(numbered.rows, output_dir, ANOMALY_SNAPSHOT)


def scrape_species(store: Store, pages: DataFrame, output_dir: str) -> DataFrame:
    """Write the last complete card per scientific name to a snapshot and read it back."""
    with in_background(store.spark):
        with small_page_batches(pages.sparkSession):
            cards = _quarantine_parse_errors(
                store, REJECTED_CARDS, parse_species_cards(pages)
            )
        listings = snapshots.deduplicate_listings(cards, ["page_id", "card_pos"])
        numbered = number_rows(listings, ["place"], "src_pos", start=0)
        return _publish_snapshot(numbered.rows, output_dir, SPECIES_RECORDS)


def convert_anomaly_documents(
    store: Store, files: DataFrame, output_dir: str
) -> DataFrame:
    """Convert each anomaly document to JSON Lines and read the output back."""
    entries = _quarantine_parse_errors(
        store, REJECTED_ANOMALY_ENTRIES, snapshots.anomaly_entries(files)
    )
    return _publish_snapshot(
        snapshots.anomaly_lines(entries), output_dir, ANOMALY_FILE_LINES
    )


def convert_species_documents(
    store: Store, files: DataFrame, output_dir: str
) -> DataFrame:
    """Convert each species document to JSON Lines and read the output back."""
    entries = _quarantine_parse_errors(
        store, REJECTED_SPECIES_FILES, snapshots.species_entries(files)
    )
    return _publish_snapshot(
        snapshots.species_lines(entries), output_dir, SPECIES_FILE_LINES
    )
