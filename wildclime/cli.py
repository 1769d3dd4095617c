"""Collect, load, migrate and report on weather, climate and species data."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from wildclime import queries
from wildclime.plans import categories, normalization, programs, region_store, scraping
from wildclime.plans.fetching import FetchPolicy
from wildclime.plans.forecast_cache import import_cache_files
from wildclime.plans.geography import Geography, scope_suggestions
from wildclime.plans.repair import repair_city_store
from wildclime.plans.species_load import apply_assessments, replay_quarantine
from wildclime.plans.weather_load import merge_revisions
from wildclime.schemas import (
    ANOMALY_PAGES,
    ANOMALY_RECORDS,
    FORECAST_RESPONSES,
    LOCATIONS,
    REJECTED_LISTINGS,
    SPECIES_PAGES,
    SPECIES_RECORDS,
)
from wildclime.scratch import scratch_scope
from wildclime.session import build_session
from wildclime.sources import snapshots
from wildclime.sources.documents import DocumentFolder, read_documents
from wildclime.sources.forecasts import read_cache_files
from wildclime.sources.providers import LiveProvider
from wildclime.sources.tables import DataFolder
from wildclime.store import FILE_BYTES, PARTITION_ROWS, Store
from wildclime.streaming.batches import await_all, read_parquet_stream
from wildclime.streaming.loads import (
    append_species,
    append_weather,
    ingest_landing_folder,
    follow_region_store,
    merge_weather,
)
from wildclime.vocabulary import HOURLY_REQUEST_LIMIT


def collect(spark: SparkSession, args: argparse.Namespace) -> None:
    """Request the forecasts that the cache lacks, and store the new days."""
    store = Store(spark, args.store)
    if args.cache_files:
        import_cache_files(store, read_cache_files(spark, args.cache_files))
    programs.collect_weather(
        store,
        DataFolder(spark, args.data).read(LOCATIONS),
        LiveProvider(args.url, args.allowance, lanes=args.lanes),
        FetchPolicy(budget=args.budget, retry_delay=args.retry_delay),
        refresh=args.refresh,
        cap=args.cap,
    )


def scrape(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn captured pages into the snapshots OUTPUT/anomalies and OUTPUT/species."""
    store = Store(spark, args.region_store)
    data = DataFolder(spark, args.data)
    scraping.scrape_anomalies(
        store, data.documents(ANOMALY_PAGES), f"{args.output}/anomalies"
    )
    scraping.scrape_species(
        store, data.documents(SPECIES_PAGES), f"{args.output}/species"
    )


def convert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite single-document snapshots as JSON Lines, which the loads read."""
    store = Store(spark, args.region_store)
    anomalies = read_documents(spark, f"{args.snapshots}/anomalies")
    species = read_documents(spark, f"{args.snapshots}/species")
    scraping.convert_anomaly_documents(store, anomalies, f"{args.output}/anomalies")
    scraping.convert_species_documents(store, species, f"{args.output}/species")


def _snapshot_records(spark: SparkSession, args: argparse.Namespace) -> list[DataFrame]:
    if not args.snapshots:
        data = DataFolder(spark, args.data)
        return [data.read(SPECIES_RECORDS), data.read(ANOMALY_RECORDS)]
    listings = snapshots.read_species_snapshots(
        spark, f"{args.snapshots}/species", "lines"
    )
    anomalies = snapshots.read_anomaly_snapshots(
        spark, f"{args.snapshots}/anomalies", "lines"
    )
    return [
        snapshots.snapshots_to_records(listings),
        snapshots.snapshots_to_records(anomalies),
    ]


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the response log, the listings and the anomalies into the city store."""
    data = DataFolder(spark, args.data)
    programs.load_city_store(
        Store(spark, args.store),
        data.documents(FORECAST_RESPONSES),
        *_snapshot_records(spark, args),
        Geography.of(data),
        cap=args.cap,
        strict=args.strict,
    )


def load_regions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the snapshots into the region store, continuing after what it holds."""
    store = Store(spark, args.region_store)
    if args.layout == "document":
        folders = (f"{args.snapshots}/{kind}" for kind in ("anomalies", "species"))
        region_store.build(
            store, *(DocumentFolder(spark, path) for path in folders), args.cap
        )
    else:
        listings, anomalies = _snapshot_records(spark, args)
        region_store.load_listings(store, listings, args.cap)
        region_store.load_anomaly_records(store, anomalies, args.cap)


def rescrape(spark: SparkSession, args: argparse.Namespace) -> None:
    """Scrape the pages into OUTPUT, and add the years and species that the region store lacks."""
    data = DataFolder(spark, args.data)
    pages = data.documents(ANOMALY_PAGES), data.documents(SPECIES_PAGES)
    facts = programs.rescrape(Store(spark, args.region_store), *pages, args.output)
    facts.groupBy("table_name", "status").count().orderBy("table_name", "status").show()


def stream_regions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load what has arrived in INBOX/anomalies and INBOX/species into the region store."""
    records = read_parquet_stream(spark, f"{args.inbox}/anomalies", ANOMALY_RECORDS)
    listings = read_parquet_stream(spark, f"{args.inbox}/species", SPECIES_RECORDS)
    store = Store(spark, args.region_store)
    await_all(
        follow_region_store(store, records, listings, args.interval, by_key=args.by_key)
    )


def stream_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the whole snapshot and cache files that have landed in INBOX, each once."""
    store = Store(spark, args.region_store)
    await_all(
        ingest_landing_folder(
            store, args.inbox, args.interval, documents=args.documents
        )
    )


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the files of responses or listings that have arrived in a folder since the last run."""
    store = Store(spark, args.store)
    geography = Geography.of(DataFolder(spark, args.data))
    if args.table != "species":
        responses = read_parquet_stream(spark, args.inbox, FORECAST_RESPONSES)
        apply = merge_weather if args.table == "revisions" else append_weather
        job = apply(store, responses, geography.locations, args.interval)
    else:
        listings = read_parquet_stream(spark, args.inbox, SPECIES_RECORDS)
        job = append_species(store, listings, geography, args.interval)
    job.awaitTermination()


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Let the newest forecasts or assessments replace the stored ones."""
    store = Store(spark, args.store)
    data = DataFolder(spark, args.data)
    if args.table == "weather":
        merge_revisions(store, data.documents(FORECAST_RESPONSES), data.read(LOCATIONS))
    else:
        apply_assessments(store, data.read(SPECIES_RECORDS), Geography.of(data))


def replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the quarantined listings whose scope can be corrected, and release them."""
    store = Store(spark, args.store)
    geography = Geography.of(DataFolder(spark, args.data))
    if args.corrections:
        corrections = spark.read.csv(args.corrections, header=True, escape='"')
    else:
        suggestions = scope_suggestions(
            store.read_or_empty(REJECTED_LISTINGS), geography
        )
        corrections = suggestions.withColumnRenamed("suggestion", "corrected_scope")
    replay_quarantine(store, corrections, geography).groupBy("outcome").count().show()


def repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Archive the rows that break a reference or a key, and correct miswritten labels."""
    locations = DataFolder(spark, args.data).read(LOCATIONS)
    actions = repair_city_store(Store(spark, args.store), locations)
    actions.groupBy("table_name", "action").count().orderBy(
        "table_name", "action"
    ).show()


def normalize(spark: SparkSession, args: argparse.Namespace) -> None:
    """Migrate the city store to dimensions and keys, and show a sample of the result."""
    normalization.migrate_and_verify(Store(spark, args.store)).show(truncate=False)


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the small files that loads and streams have left in the city store."""
    programs.compact_city_store(Store(spark, args.store), args.file_mb << 20)


def partition(spark: SparkSession, args: argparse.Namespace) -> None:
    """Lay the city store out for frequent merges, which then read only their own partitions."""
    programs.partition_city_store(Store(spark, args.store, partition_rows=args.rows))


def bucket(spark: SparkSession, args: argparse.Namespace) -> None:
    """Lay the two weather tables out for frequent reports, which then join them in place."""
    programs.bucket_weather(Store(spark, args.store), args.buckets)


def unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders of a store that may be removed once nobody reads them."""
    for folder in Store(spark, args.store).unused_folders():
        print(folder)


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the text reports, the count CSV and the data of the charts below OUTPUT."""
    counts = categories.counts_in_store(Store(spark, args.region_store))
    locations = DataFolder(spark, args.data).read(LOCATIONS)
    programs.write_reports(Store(spark, args.store), locations, counts, args.output)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one query on a data folder without changing it, and show or save the result."""
    result = queries_by_name()[args.name](spark, args.data)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=False)


def queries_by_name() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: function
        for topic in queries.TOPICS
        for name, function in inspect.getmembers(topic, inspect.isfunction)
        if function.__module__ == topic.__name__ and not name.startswith("_")
    }


_FOLDER_OPTIONS = {
    "--data": "folder of the input tables, each <name>.parquet",
    "--store": "folder of the city store",
    "--region-store": "folder of the region store",
    "--snapshots": "folder with the subfolders anomalies and species",
    "--inbox": "folder in which Parquet files arrive",
    "--output": "folder whose named subfolders are overwritten",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "wildclime", description=__doc__, fromfile_prefix_chars="@"
    )
    commands = parser.add_subparsers(required=True)

    def command(
        run: Callable, *folders: str, capped: bool = False
    ) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        options = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        options.set_defaults(run=run)
        for folder in folders:
            options.add_argument(folder, required=True, help=_FOLDER_OPTIONS[folder])
        if capped:
            options.add_argument(
                "--cap", type=int, help="new rows per table and run; default all"
            )
        return options

    options = command(collect, "--data", "--store", capped=True)
    options.add_argument(
        "--url", required=True, help="address containing {provider_key}"
    )
    options.add_argument(
        "--allowance", type=int, default=HOURLY_REQUEST_LIMIT, help="requests an hour"
    )
    options.add_argument(
        "--lanes", type=int, default=1, help="tasks that share the allowance"
    )
    options.add_argument(
        "--budget", type=int, help="requests in this run; default no limit"
    )
    options.add_argument(
        "--retry-delay", type=float, default=3600, help="seconds before a retry"
    )
    cache = options.add_mutually_exclusive_group()
    cache.add_argument("--cache-files", help="folder of saved cache files to use first")
    cache.add_argument("--refresh", action="store_true", help="discard the cache first")

    command(scrape, "--data", "--region-store", "--output")
    command(convert, "--snapshots", "--region-store", "--output")

    options = command(load, "--data", "--store", capped=True)
    options.add_argument(
        "--snapshots", help="take listings and anomalies from here, not from DATA"
    )
    options.add_argument(
        "--strict", action="store_true", help="fail on a bad item or number"
    )

    options = command(load_regions, "--snapshots", "--region-store", capped=True)
    options.add_argument(
        "--layout",
        choices=["lines", "document"],
        default="lines",
        help="of the JSON snapshots",
    )
    command(rescrape, "--data", "--region-store", "--output")

    city_stream = command(stream, "--inbox", "--data", "--store")
    city_stream.add_argument("table", choices=["weather", "revisions", "species"])
    region_stream = command(stream_regions, "--inbox", "--region-store")
    region_stream.add_argument(
        "--by-key",
        action="store_true",
        help="keep one anomaly per region and year, the first",
    )
    file_stream = command(stream_files, "--inbox", "--region-store")
    file_stream.add_argument(
        "--documents",
        action="store_true",
        help="JSON files land as INBOX/<kind>/<name>",
    )
    for options in (city_stream, region_stream, file_stream):
        options.add_argument(
            "--interval", help="keep running, with a batch every '5 minutes', say"
        )

    options = command(compact, "--store")
    options.add_argument(
        "--file-mb", type=int, default=FILE_BYTES >> 20, help="target file size"
    )

    options = command(partition, "--store")
    options.add_argument(
        "--rows", type=int, default=PARTITION_ROWS, help="per hash partition"
    )
    command(bucket, "--store").add_argument(
        "--buckets", type=int, required=True, help="per table"
    )

    command(merge, "--data", "--store").add_argument(
        "table", choices=["weather", "species"]
    )
    command(replay, "--data", "--store").add_argument(
        "--corrections",
        help="CSV headed scope,corrected_scope; default the nearest spellings",
    )
    command(repair, "--data", "--store")
    command(normalize, "--store")
    command(unused, "--store")
    command(report, "--data", "--store", "--region-store", "--output")

    options = command(query, "--data")
    names = sorted(queries_by_name())
    options.add_argument("name", choices=names, metavar="NAME", help=", ".join(names))
    options.add_argument("--save", help="new folder for the whole result, as Parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("wildclime").setLevel(logging.INFO)
    spark = build_session()
    with scratch_scope(spark):
        args.run(spark, args)
