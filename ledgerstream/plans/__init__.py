"""Runnable jobs: each takes (spark, data_dir) and returns the job's result DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet``.  Jobs that must write
(facts, quarantines, checkpoints) write under the session's shared work folder.
"""
