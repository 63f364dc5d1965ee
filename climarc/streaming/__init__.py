"""Structured Streaming versions of the feed and archive jobs.

Both streams read Parquet files landing in a folder, with a fixed schema,
and apply each micro-batch with ``foreachBatch``.  Every write a batch makes
is idempotent (message ids are logged before current rows are recomputed;
side tables skip rows already stored; latest records are chosen by an order
that does not depend on arrival), so a batch replayed after a failure or a
restart from the checkpoint changes nothing: the final tables are exactly
those of the batch jobs over the same input.
"""
