"""Incremental versions of the training-log and ensemble jobs on Structured Streaming.

Both read files as they land in a folder, process micro-batches with ``foreachBatch`` and keep
their results in Parquet tables partitioned by ``run_id``. A batch only recomputes the runs it
touches and overwrites exactly those partitions (dynamic partition overwrite), so replaying a
batch after a failure changes nothing, and a restart from the same checkpoint resumes after
the last committed batch.
"""
