"""Parse anomaly table rows and species cards from scraped web pages."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wildclime.functions.text import first_item, strip
from wildclime.session import SETTINGS, configured
from wildclime.sources.markup import Field, Selector, extract_html_records

# HTML selectors for the records and fields on the two source sites.
TABLE_ROW = Selector("tr", role="row")
TABLE_ROW_FIELDS = {
    "year": Field(Selector("a")),
    "value_cell": Field(Selector("td"), nth=1),
    "anomaly": Field(Selector("td"), nth=1, attribute="data-sortval"),
}
CARD = Selector("li", "list-results__item")
CARD_FIELDS = {
    "scientific_name": Field(Selector("p", "list-results__subtitle"), nth=-1),
    "common_name": Field(Selector("h2", "list-results__title")),
    "population_status": Field(Selector("span", "species-population")),
    "red_list_category": Field(Selector("a", "species-category"), attribute="title"),
    "scope": Field(Selector("span", "species-assessment")),
}

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_parse_lock = threading.RLock()


@contextmanager
def small_page_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches to a few megabytes, unless the session already configures a size.

    The session config is shared between threads, so a lock serializes these blocks.
    """
    with _parse_lock:
        batch_bytes = spark.conf.get(
            _ARROW_BATCH_BYTES_KEY, SETTINGS[_ARROW_BATCH_BYTES_KEY]
        )
        with configured(spark, {_ARROW_BATCH_BYTES_KEY: batch_bytes}):
            yield


def parse_anomaly_table_rows(pages: DataFrame) -> DataFrame:
    """Extract the raw values of each page's table rows, skipping the header.

    ``row_pos`` is 1-based. ``error`` identifies what is missing from an incomplete row.
    """
    records = extract_html_records(F.col("html"), TABLE_ROW, TABLE_ROW_FIELDS)
    rows = pages.select(
        "page_id", "region", F.posexplode(records).alias("row_pos", "row")
    )
    return rows.where(F.col("row_pos") > 0).select(
        "page_id",
        "row_pos",
        "region",
        "row.year",
        "row.anomaly",
        F.when(F.col("row.year").isNull(), "no_year_link")
        .when(F.col("row.value_cell").isNull(), "no_value_cell")
        .alias("error"),
    )


def parse_species_cards(pages: DataFrame) -> DataFrame:
    """Extract each page's species cards, keeping only the first scope of each card.

    ``card_pos`` is 1-based. ``error`` names the first column missing from an incomplete card.
    """
    records = extract_html_records(F.col("html"), CARD, CARD_FIELDS)
    card = F.col("card")
    missing_fields = (F.when(card[column].isNull(), column) for column in CARD_FIELDS)
    return pages.select("page_id", F.posexplode(records).alias("pos", "card")).select(
        "page_id",
        (F.col("pos") + 1).alias("card_pos"),
        strip(card["scientific_name"]).alias("scientific_name"),
        strip(card["common_name"]).alias("common_name"),
        strip(card["population_status"]).alias("population_status"),
        card["red_list_category"].alias("red_list_category"),
        first_item(strip(card["scope"])).alias("scope"),
        F.coalesce(*missing_fields).alias("error"),
    )
