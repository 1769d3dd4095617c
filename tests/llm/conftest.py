import pytest

from tests.llm.corpus import DOCS_SCHEMA


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure({"spark.sql.shuffle.partitions": "3"})


@pytest.fixture
def docs(frame):
    """Build a documents DataFrame from ``(doc_id, text)`` tuples."""
    return lambda rows: frame(DOCS_SCHEMA, rows).coalesce(2)


@pytest.fixture
def no_broadcasts(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
