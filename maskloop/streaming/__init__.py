"""Structured Streaming jobs over the event logs.

Every stream reads a table folder as a file source and writes through ``foreachBatch``.  Each
micro-batch is first de-duplicated against the event ids already seen on the same event
days (an append-only id table partitioned by batch and day, so a retried batch ignores its own
earlier attempt), then reduced to partial aggregates written under ``batch_id=<n>`` in
overwrite mode.  A result is the merge of all partials, so late events always count, no
unbounded operator state is kept, and a restart from the checkpoint repeats nothing.
"""
