"""Schemas for the inputs, the two stores and their quarantine tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Table:
    """A table definition: its name and ordered columns with their SQL types."""

    def __init__(self, name: str, /, **types: str) -> None:
        self.name = name
        self.types = types
        self.sort_key: tuple[str, ...] = ()
        self.partition_key = self.id_column

    def sorted_by(self, *columns: str) -> "Table":
        """Set the sort key for stored files, so lookups on it can skip most Parquet pages.

        The first column also becomes the partition key, which defaults to the ID column.
        """
        self.sort_key = columns
        return self.partitioned_by(columns[0])

    def partitioned_by(self, column: str) -> "Table":
        """Set the partition key for merge rewrites: by day for a date column, otherwise by hash."""
        self.partition_key = column
        return self

    @property
    def has_daily_partitions(self) -> bool:
        return self.types[self.partition_key] == "date"

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def id_column(self) -> str:
        return self.columns[0]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{column}` {sql_type}" for column, sql_type in self.types.items()
        )

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select exactly the declared columns and cast them to the declared types."""
        return rows.selectExpr(
            *(
                f"CAST(`{name}` AS {sql_type}) AS `{name}`"
                for name, sql_type in self.types.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema that the optimizer can prune from any plan."""
        nulls = spark.range(1).select(
            *(F.lit(None).alias(column) for column in self.types)
        )
        return self.conform(nulls).limit(0)


_DAY_KEY_TYPES = {"location_id": "bigint", "date": "date"}
_RAW_ANOMALY_TYPES = {"region": "string", "year": "string", "anomaly": "string"}
_LABEL_TYPES = {
    "common_name": "string",
    "population_status": "string",
    "red_list_category": "string",
}
_LISTING_TYPES = {"scientific_name": "string", **_LABEL_TYPES, "scope": "string"}

DAY_KEY = list(_DAY_KEY_TYPES)
SOURCE_ORDER = ("src_pos",)

# Lookup tables
LOCATIONS = Table(
    "locations", location_id="bigint", provider_key="string", city="string"
)
AREA_CITIES = Table("area_cities", area="string", kind="string", cities="array<string>")

# Raw inputs. The first column is the input order, used as the tiebreaker for duplicate keys.
FORECAST_RESPONSES = Table(
    "forecast_responses",
    response_id="bigint",
    provider_key="string",
    fetched_at="timestamp_ntz",
    status="int",
    body="string",
)
ANOMALY_PAGES = Table(
    "anomaly_pages", page_id="bigint", url="string", region="string", html="string"
)
SPECIES_PAGES = Table("species_pages", page_id="bigint", url="string", html="string")
LANDED_FILES = Table("landed_files", file_id="bigint", kind="string", content="string")
ANOMALY_RECORDS = Table("anomaly_records", src_pos="bigint", **_RAW_ANOMALY_TYPES)
SPECIES_RECORDS = Table("species_records", src_pos="bigint", **_LISTING_TYPES)

# Snapshot files converted to JSON Lines; src_pos is the position within the source file.
ANOMALY_FILE_LINES = Table(
    "anomaly_file_lines", file_id="bigint", **ANOMALY_RECORDS.types
)
SPECIES_FILE_LINES = Table(
    "species_file_lines", file_id="bigint", **SPECIES_RECORDS.types
)

# The city store
WEATHER = Table(
    "weather",
    weather_id="bigint",
    **_DAY_KEY_TYPES,
    temperature="double",
    humidity="double",
    precipitation="double",
).sorted_by("date", "location_id")
WEATHER_DETAILS = Table(
    "weather_details", id="bigint", **_DAY_KEY_TYPES, wind_speed="double"
).sorted_by("date", "location_id")
SPECIES = Table("species", id="bigint", **_LABEL_TYPES, location_id="bigint").sorted_by(
    "common_name", "location_id"
)
LEGACY_SPECIES = Table(
    "species",
    id="bigint",
    name="string",
    status="string",
    red_list="string",
    location_id="bigint",
)
CLIMATE = Table(
    "climate",
    id="bigint",
    region="string",
    year="int",
    temp_anomaly="double",
    location_id="bigint",
).sorted_by("region", "year")
CITY_TABLES = (WEATHER, WEATHER_DETAILS, SPECIES, CLIMATE)
# Archive tables for rows removed by a repair, keyed by source table name.
ARCHIVES = {
    table.name: Table(f"archived_{table.name}", **table.types, action="string")
    for table in CITY_TABLES
}
FORECAST_CACHE = Table(
    "forecast_cache",
    cache_key="string",
    items="array<string>",
    origin="string",
    file_id="bigint",
    response_id="bigint",
).sorted_by("cache_key")

# The normalized city store. Dimension keys are assigned from 1 in first-seen order.
SPECIES_NAMES = Table("species_names", id="bigint", common_name="string").sorted_by(
    "common_name"
)
TREND_LABELS = Table("population_status", id="bigint", population_status="string")
CATEGORY_LABELS = Table("red_list_cat", id="bigint", red_list_category="string")
REGION_LABELS = Table("regions", id="bigint", region="string")
NORMALIZED_SPECIES = Table(
    "species",
    id="bigint",
    species_name_key="bigint",
    population_status_key="bigint",
    red_list_key="bigint",
    location_id="bigint",
).sorted_by("species_name_key", "location_id")
NORMALIZED_CLIMATE = Table(
    "climate",
    id="bigint",
    geo_key="bigint",
    year="int",
    temp_anomaly="double",
    location_id="bigint",
).sorted_by("geo_key", "year")

# The region store, a star schema. It has its own three dimension tables, with keys starting at 0.
YEARLY_ANOMALIES = Table(
    "yearly_anomalies", id="bigint", region_id="bigint", year="int", anomaly="double"
).sorted_by("year")
SPECIES_FACTS = Table(
    "species",
    id="bigint",
    species="string",
    common_name="string",
    population_status_key="bigint",
    geo_key="bigint",
    red_list_key="bigint",
).sorted_by("species")
FILE_LEDGER = Table(
    "file_ledger",
    file_id="bigint",
    kind="string",
    status="string",
    rows_stored="bigint",
    first_id="bigint",
    last_id="bigint",
    newest_year="int",
    digest="string",
).sorted_by("digest")
FILE_PATHS = Table(
    "file_paths", file_id="bigint", path="string", arrived_at="timestamp"
)

# Quarantine tables: rejected input, with its source and the rejection reason.
REJECTED_FORECASTS = Table(
    "rejected_forecasts",
    response_id="bigint",
    provider_key="string",
    item_pos="int",
    reason="string",
)
REJECTED_RESPONSES = Table(
    "rejected_responses", **REJECTED_FORECASTS.types, body="string"
)
REJECTED_CACHE_ITEMS = Table(
    "rejected_cache_items",
    cache_key="string",
    item_pos="int",
    item="string",
    reason="string",
)
REJECTED_ANOMALIES = Table(
    "rejected_anomalies", **ANOMALY_RECORDS.types, reason="string"
)
REJECTED_LISTINGS = Table(
    "rejected_listings", **SPECIES_RECORDS.types, reason="string"
).partitioned_by("scope")
REJECTED_FILES = Table("rejected_files", **LANDED_FILES.types, reason="string")
REJECTED_ANOMALY_ENTRIES = Table(
    "rejected_anomaly_entries",
    file_id="bigint",
    entry_pos="int",
    text="string",
    reason="string",
)
REJECTED_SPECIES_FILES = Table(
    "rejected_species_files", file_id="bigint", text="string", reason="string"
)
REJECTED_COUNTS = Table(
    "rejected_counts", file_id="bigint", line_no="int", text="string", reason="string"
)
REJECTED_TABLE_ROWS = Table(
    "rejected_table_rows",
    page_id="bigint",
    row_pos="int",
    **_RAW_ANOMALY_TYPES,
    reason="string",
)
REJECTED_CARDS = Table(
    "rejected_cards",
    page_id="bigint",
    card_pos="int",
    **_LISTING_TYPES,
    reason="string",
)
UNMATCHED_CITIES = Table(
    "unmatched_cities", kind="string", area="string", city="string", member_pos="int"
)
UNNAMED_LOCATIONS = Table("unnamed_locations", location_id="bigint", reason="string")
