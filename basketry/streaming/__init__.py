"""Structured Streaming versions of the incremental jobs.

Each job reads its input table as a stream of delivered Parquet files and keeps
its progress and running state in Spark's checkpoint under the job's folder.
Feed ingestion appends through Spark's Parquet file sink, whose commit log
makes appends exactly-once.  The aggregating jobs write every micro-batch with
``foreachBatch`` into a folder named after the batch id.  A batch replayed after a failure writes a new attempt there and
readers use each batch's newest attempt, so output is exactly-once and nothing
is deleted; restarting with the same folder resumes from the last committed
batch.
"""
