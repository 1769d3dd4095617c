"""Test Python worker memory usage while parsing synthetic HTML pages."""

import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import card, table_row
from wildclime.plans.scraping import scrape_anomalies, scrape_species
from wildclime.sources.markup import extract_html_records
from wildclime.sources.pages import TABLE_ROW, TABLE_ROW_FIELDS


def test_peak_python_memory_grows_sublinearly_with_batch_size(monkeypatch):
    monkeypatch.setattr(F, "arrow_udf", lambda _: lambda function: function)
    page = "".join(table_row(year, "0.5") for year in range(1724, 2024))

    def measure_peak_memory(num_pages):
        pages = pa.array([page] * num_pages, pa.string())
        tracemalloc.start()
        try:
            records = extract_html_records(pages, TABLE_ROW, TABLE_ROW_FIELDS)
            assert records.value_lengths().to_pylist() == [300] * num_pages
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    measure_peak_memory(0)
    assert measure_peak_memory(100) < 2 * measure_peak_memory(10)


@pytest.mark.parametrize(
    "scrape, records", [(scrape_anomalies, 24), (scrape_species, 1)]
)
def test_scraping_limits_arrow_batch_size_without_session_config(
    spark, store, configure, tmp_path, scrape, records
):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    configure({config_key: "64m"})
    spark.conf.unset(config_key)

    @F.arrow_udf("string")
    def check_batch_size(batch: pa.Array) -> pa.Array:
        if batch.nbytes > 12 << 20:
            raise ValueError(f"{batch.nbytes} bytes in one batch")
        return batch

    content = card("Avis ficta") + table_row(2024, "0.5") * 2
    html = F.concat(F.lit(content), F.rpad(F.col("id").cast("string"), 1 << 20, " "))
    pages_df = spark.range(24, numPartitions=1).withColumns(
        {
            "page_id": F.col("id"),
            "region": F.lit("globe"),
            "html": check_batch_size(html),
        }
    )
    assert scrape(store, pages_df, str(tmp_path / "snapshot")).count() == records
    assert spark.conf.get(config_key, None) is None
