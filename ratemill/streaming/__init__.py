"""Structured Streaming jobs that keep warehouse tables up to date.

Every file restates historical dates, so late data is never dropped and no stream uses a watermark. Each stream
keeps its state in its table or in Spark's state store, with one row per key. Batch replays are
idempotent. Arrival order and batch boundaries don't affect the final tables either, except that the
publishing stream never retracts history merged from a file that is later superseded.
"""
