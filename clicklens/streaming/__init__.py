"""Structured Streaming jobs over click tables arriving as files.

Each job reads its source with ``readStream`` (new Parquet files are new
input), keeps offsets and operator state in a checkpoint folder, and writes
to a sink that is safe to replay: either Spark's file sink (exactly-once
through its metadata log) or a ``foreachBatch`` writer that overwrites the
folder of its own batch id.  A stopped job restarted on the same checkpoint
resumes where it left off, neither losing nor repeating input.
"""
