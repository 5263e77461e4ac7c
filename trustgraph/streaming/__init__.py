"""Structured Streaming jobs.

Sources are folders of Parquet files that arrive over time (``landing``).  Each job keeps
its progress in a checkpoint folder, so a stopped job started again with the same folders
continues after the last committed micro-batch, neither losing nor repeating input.

Stateful jobs keep one state row per key in Spark's state store (an update-mode streaming
aggregation; no watermark, because no row may be dropped for lateness) and write each
micro-batch's changed keys to a change log, ``<out>/changes/batch_id=N``.  Writing a batch
overwrites its own folder, so replaying a batch after a failure is harmless.  Counts only
grow, so the current value of a key is its row with the largest count
(:func:`trustgraph.streaming.jobs.latest_counts`).
"""
