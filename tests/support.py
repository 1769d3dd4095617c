"""Helpers for building test inputs and comparing results."""

import json
import math
import uuid
from contextlib import suppress
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError

from wildclime import Store

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def to_arrow_table(table, rows):
    types = (
        dict(map(str.split, table.split(",")))
        if isinstance(table, str)
        else table.types
    )
    schema = pa.schema(
        [(name, ARROW_TYPES[sql_type]) for name, sql_type in types.items()]
    )
    return pa.Table.from_pylist(
        [dict(zip(types, row, strict=True)) for row in rows], schema
    )


def write_tables(data_dir, tables):
    for table, rows in tables.items():
        pq.write_table(to_arrow_table(table, rows), data_dir / f"{table.name}.parquet")
    return str(data_dir)


def run_sql(data_dir, query):
    """Run a DuckDB query against a data directory and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def sort_rows(rows):
    """Return the rows as tuples, sorted with nulls last."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def collect_sorted(df, *columns):
    return sort_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(actual, expected):
    """Assert that the rows match, ignoring order and allowing a small float tolerance."""

    def non_float_key(row):
        return [
            (value is None, value)
            for value in row
            if not isinstance(value, float | None)
        ]

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    actual, expected = (
        sorted(sort_rows(rows), key=lambda row: repr(non_float_key(row)))
        for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"{left} is not {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def collect_stage_metrics(spark, action, metric):
    """Run ``action`` and return the given Spark metric for each of its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "measured")
    action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    values = []
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # In a long session, the status store evicts skipped stages before any executed ones.
        with suppress(Py4JJavaError):
            values.append(getattr(status_store.lastStageAttempt(stage_id), metric)())
    assert any(values)
    return values


def get_data_file_sizes(store, table=None):
    """Return the size of each Parquet file in a table or the whole store, across all versions."""
    directory = Path(store.root, table.name if table else "")
    return {path: path.stat().st_size for path in directory.rglob("part-*.parquet")}


def read_part_files(output_dir):
    """Return the text of an output directory's part files, concatenated in filename order."""
    return b"".join(
        part.read_bytes() for part in sorted(Path(output_dir).glob("part-*"))
    ).decode()


def march(day):
    return date(2025, 3, day)


def item(day, temperature=20.0, wet=False, wind=None, **overrides):
    """Build a forecast item for a day in March."""
    day_forecast = {"HasPrecipitation": wet}
    if wind is not None:
        day_forecast["Wind"] = {"Speed": {"Value": wind}}
    return {
        "Date": f"{march(day)}T07:00:00+10:00",
        "Temperature": {"Maximum": {"Value": temperature}},
        "Day": day_forecast,
        **overrides,
    }


def body(*items):
    return json.dumps({"DailyForecasts": items})


def response(response_id, provider_key, body_text, status=200, hour=0):
    return response_id, provider_key, datetime(2025, 3, 1, hour, 30), status, body_text


def card(
    scientific_name,
    common_name="Sample",
    trend="Stable",
    category="Vulnerable",
    scope="Global",
):
    return (
        f'<li class="list-results__item"><h2 class="list-results__title">{common_name}</h2>'
        f'<p class="list-results__subtitle">{scientific_name}</p>'
        f'<span class="species-population">{trend}</span>'
        f'<a class="species-category" title="{category}">?</a>'
        f'<span class="species-assessment">{scope}</span></li>'
    )


def table_row(year, anomaly):
    return (
        f'<tr role="row"><td><a>{year}</a></td><td data-sortval="{anomaly}">?</td></tr>'
    )


class Interrupted(Exception):
    pass


class FailingStore(Store):
    """A store that simulates a job failure just before or after writing to a given table."""

    def __init__(self, store, table, after_writing=False):
        super().__init__(store.spark, store.root)
        self.fatal_table = table.name
        self.after_writing = after_writing

    def append(self, table, rows):
        self._risk(super().append, table, rows)

    def replace(self, table, rows):
        self._risk(super().replace, table, rows)

    def revise(self, table, affected, revised):
        return self._risk(super().revise, table, affected, revised)

    def _risk(self, write_fn, table, *args):
        if table.name != self.fatal_table:
            return write_fn(table, *args)
        if self.after_writing:
            write_fn(table, *args)
        raise Interrupted(table.name)
