"""Structured Streaming jobs over arriving ticket and consulting-job rows.

Both jobs write each micro-batch's output as a labelled append to a
``TableStore`` table from ``foreachBatch``.  A batch that Spark replays
after a failure finds its label already committed and writes nothing, so
together with the stream checkpoint every row is counted exactly once.
"""
