"""Jobs that process landed files as a stream, as they arrive.

Each reads a landed table with Spark's file stream source, applies the same
stateless operators as the batch jobs, and appends to a Parquet sink whose
commit log, together with the checkpoint, makes every file count exactly
once across stops and restarts.
"""
