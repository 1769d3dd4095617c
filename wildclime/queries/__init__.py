"""Job entry points: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet`` and is read-only. Load and migration jobs
run against a temporary store in scratch space, seeded from the stored tables in ``data_dir``. Jobs
that write files also use scratch space unless ``output`` is given.

Each module has a ``_sql`` counterpart with equivalent DuckDB SQL queries used by the tests.
"""

from wildclime.queries import (
    climate,
    estimates,
    migration,
    pages,
    regions,
    reports,
    species,
    streams,
    weather,
)

TOPICS = (
    weather,
    climate,
    species,
    pages,
    regions,
    migration,
    reports,
    streams,
    estimates,
)
