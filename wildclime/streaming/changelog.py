"""Keyed state in which each micro-batch reads and writes only the keys it contains."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wildclime.operators.joins import prefilter_by_keys
from wildclime.operators.survivors import keep_last
from wildclime.schemas import Table
from wildclime.scratch import materialize_with_pruning_filter
from wildclime.store import Store


class Changelog(Table):
    """A table to which each batch appends its changed rows, tagged with its ``batch_id``.

    The sort key is also the record key, and the latest row per key is its current state.
    Compaction drops superseded rows every ``compact_every`` batches to bound each key's history.
    Use it for jobs that need a key's state from before the batch, which Spark's streaming
    aggregations do not emit.
    """

    compact_every = 32

    def __init__(self, name: str, /, **types: str) -> None:
        super().__init__(name, **types, batch_id="bigint")

    def current(self, store: Store) -> DataFrame:
        """Return the latest row for each key."""
        return self._last(store.read_or_empty(self)).drop("batch_id")

    def with_former(
        self, store: Store, batch_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Add a ``former`` struct with each key's row from before this batch, even on replay."""
        batch_df, pruning_filter = materialize_with_pruning_filter(
            batch_df, self.sort_key[0]
        )
        history_df = store.read_or_empty(self).where(
            pruning_filter & (F.col("batch_id") < batch_id)
        )
        latest_df = self._last(prefilter_by_keys(history_df, batch_df, self.sort_key))
        previous_state_df = latest_df.select(
            *self.sort_key, F.struct("*").alias("former")
        )
        return batch_df.join(previous_state_df, list(self.sort_key), "left")

    def record(self, store: Store, changes_df: DataFrame, batch_id: int) -> None:
        if batch_id % self.compact_every == 0 and store.exists(self):
            compacted_df = self._last(
                store.read(self).where(F.col("batch_id") < batch_id)
            )
            store.replace(self, compacted_df.repartitionByRange(*self.sort_key))
        store.append(self, changes_df.withColumn("batch_id", F.lit(batch_id)))

    def _last(self, rows: DataFrame) -> DataFrame:
        return keep_last(rows, self.sort_key, ["batch_id"]).select(*self.columns)
