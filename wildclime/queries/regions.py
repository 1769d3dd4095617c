"""Jobs that convert snapshot files, load them into the region store and build its reports."""

from pyspark.sql import DataFrame, SparkSession

from wildclime.operators.loading import append_in_batches
from wildclime.operators.manifest import manifest_table, with_id_ranges
from wildclime.plans import categories, programs, region_store, scraping
from wildclime.schemas import (
    ANOMALY_PAGES,
    ANOMALY_RECORDS,
    SPECIES,
    SPECIES_FACTS,
    SPECIES_PAGES,
    SPECIES_RECORDS,
    YEARLY_ANOMALIES,
)
from wildclime.scratch import new_scratch_path
from wildclime.sinks import write_counts_csv
from wildclime.sources.counts import read_exported_counts
from wildclime.sources.documents import read_documents, split_documents
from wildclime.sources.snapshots import species_entries
from wildclime.sources.tables import DataFolder
from wildclime.vocabulary import FIRST_ASSESSED_KEY


def convert_anomaly_snapshots(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Convert the landed anomaly documents, or those in ``folder`` if given, to JSON Lines."""
    data = DataFolder(spark, data_dir)
    files = read_documents(spark, folder) if folder else data.landed("anomalies")
    output = output or new_scratch_path(spark, "anomaly-lines")
    return scraping.convert_anomaly_documents(data.trial_store(), files, output)


def convert_species_snapshots(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Convert the landed species documents, or those in ``folder`` if given, to JSON Lines."""
    data = DataFolder(spark, data_dir)
    files = read_documents(spark, folder) if folder else data.landed("species")
    output = output or new_scratch_path(spark, "species-lines")
    return scraping.convert_species_documents(data.trial_store(), files, output)


def split_species_documents(
    spark: SparkSession, data_dir: str, range_bytes: int = 4096
) -> DataFrame:
    """Parse landed species documents into ordered listings, splitting large files into chunks."""
    chunks = split_documents(DataFolder(spark, data_dir).landed("species"), range_bytes)
    return species_entries(chunks).drop("text")


def load_anomaly_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the anomaly snapshot files into an empty yearly fact table, and return the table."""
    data = DataFolder(spark, data_dir)
    store = data.trial_store()
    region_store.load_anomaly_files(store, data.landed("anomalies"))
    return store.read(YEARLY_ANOMALIES)


def load_species_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the species snapshot files into an empty species fact table, and return the table."""
    data = DataFolder(spark, data_dir)
    store = data.trial_store()
    region_store.load_species_files(store, data.landed("species"))
    return store.read(SPECIES_FACTS)


def resume_star_load(
    spark: SparkSession, data_dir: str, batch_size: int = 25
) -> DataFrame:
    """Load yearly facts in two capped runs, one uncapped run and a final no-op run."""
    data = DataFolder(spark, data_dir)
    store = data.trial_store()
    facts = region_store.yearly_facts_from_records(store, data.read(ANOMALY_RECORDS))
    return append_in_batches(
        store, YEARLY_ANOMALIES, facts, [batch_size, batch_size, None, None]
    )


def resume_species_star_load(
    spark: SparkSession, data_dir: str, batch_size: int = 25
) -> DataFrame:
    """Load species facts from the listings in two capped runs and one uncapped run."""
    data = DataFolder(spark, data_dir)
    store = data.trial_store()
    region_store.seed_dimensions(store)
    facts = region_store.species_facts(data.read(SPECIES_RECORDS), ["src_pos"])
    return append_in_batches(
        store, SPECIES_FACTS, facts, [batch_size, batch_size, None]
    )


def resume_snapshot_load(
    spark: SparkSession, data_dir: str, batch_size: int = 25
) -> DataFrame:
    """Load anomaly files in two capped runs and one uncapped run; return each file's ID range."""
    data = DataFolder(spark, data_dir)
    store = data.trial_store()
    for size in (batch_size, batch_size, None):
        region_store.load_anomaly_files(store, data.landed("anomalies"), size)
    return with_id_ranges(store.read(manifest_table(YEARLY_ANOMALIES))).drop("digest")


def build_region_store(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """Run the star schema build ``runs`` times and count the facts per dimension row."""
    data = DataFolder(spark, data_dir)
    store = data.trial_store()
    for _ in range(runs):
        region_store.build(store, data.landed("anomalies"), data.landed("species"))
    return region_store.dimension_usage(store)


def rescrape_region_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema, insert missing facts from a rescrape and return each fact's status."""
    data = DataFolder(spark, data_dir)
    store = data.trial_store()
    region_store.build(store, data.landed("anomalies"), data.landed("species"))
    pages = data.documents(ANOMALY_PAGES), data.documents(SPECIES_PAGES)
    return programs.rescrape(store, *pages, new_scratch_path(spark, "snapshots"))


def reconcile_species_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the city and region stores, flagging unmatched species and category conflicts."""
    data = DataFolder(spark, data_dir)
    store = data.trial_store()
    region_store.load_species_files(store, data.landed("species"))
    return region_store.reconcile(data.read(SPECIES), store.read(SPECIES_FACTS))


def regional_warming_and_threat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recent warming and the share of threatened species per region in the star schema."""
    data = DataFolder(spark, data_dir)
    store = data.trial_store()
    region_store.build(store, data.landed("anomalies"), data.landed("species"))
    return region_store.warming_and_threat(store)


def category_counts_export(
    spark: SparkSession,
    data_dir: str,
    min_key: int = FIRST_ASSESSED_KEY,
    output: str | None = None,
) -> DataFrame:
    """Export the species counts by region and category as CSV, and read them back."""
    output_dir = output or new_scratch_path(spark, "counts")
    listings = DataFolder(spark, data_dir).read(SPECIES_RECORDS)
    write_counts_csv(categories.counts_in_listings(listings, min_key), output_dir)
    return read_exported_counts(spark, output_dir)


def category_matrix(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Pivot the landed count files into a region-by-category matrix for the heatmap."""
    data = DataFolder(spark, data_dir)
    return categories.count_matrix(
        data.trial_store(), data.landed("counts"), strict=strict
    )
