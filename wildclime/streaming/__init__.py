"""Streaming jobs that keep a store up to date as files arrive.

No job uses a watermark, so late data is never dropped. Each job keeps its checkpoint in the
store, and batches are idempotent, so Spark can safely replay one after a failure.
"""
