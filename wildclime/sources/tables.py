"""Input tables stored as ``<name>.parquet`` in a single folder."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wildclime.schemas import AREA_CITIES, LANDED_FILES, LOCATIONS, Table
from wildclime.scratch import new_scratch_path
from wildclime.store import Store
from wildclime.vocabulary import CORE_CITIES, STANDARD_AREAS


class DataFolder:
    """Read-only access to a folder of tables, each read with its declared schema."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.ddl).parquet(
            f"{self.folder}/{table.name}.parquet"
        )

    def documents(self, table: Table) -> DataFrame:
        """Read a table of pages or response bodies, partitioned for parsing on all cores."""
        return spread(self.read(table))

    def landed(self, kind: str) -> DataFrame:
        """Return ``file_id`` and ``content`` for the landed files of the given kind."""
        files = self.read(LANDED_FILES).where(F.col("kind") == kind)
        return spread(files.select("file_id", "content"))

    def trial_store(self, *tables: Table) -> Store:
        """Create a store in scratch space that uses these tables as its read-only base."""
        base = {table.name: self.read(table) for table in tables}
        return Store(self.spark, new_scratch_path(self.spark, "store"), base)


def spread(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the input splits would leave at least half of them idle.

    Documents compress so well that one split can take minutes to parse. Large inputs already
    have enough splits and are not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 2 * df.rdd.getNumPartitions() <= cores else df


def standard_locations(
    spark: SparkSession, provider_keys: Mapping[str, str]
) -> DataFrame:
    """Build a locations table of the core cities. ``provider_keys`` maps city names to keys."""
    rows = [
        (i, provider_keys[city], city) for i, city in enumerate(CORE_CITIES, start=1)
    ]
    return spark.createDataFrame(rows, LOCATIONS.ddl)


def standard_area_cities(spark: SparkSession) -> DataFrame:
    """Build the table that maps the standard regions and scopes to their core cities."""
    return spark.createDataFrame(list(STANDARD_AREAS), AREA_CITIES.ddl)
