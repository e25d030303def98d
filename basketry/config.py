"""Where jobs put what they write.

Jobs never write to machine-local scratch space.  Outputs, published tables and
streaming checkpoints live under the shared folder the cluster names in
``spark.checkpoint.dir`` (or the checkpoint folder set on the SparkContext);
when a deployment leaves both unset, the SQL warehouse folder is used instead,
unless that is a local path and Spark runs on several machines.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder under which this library writes its outputs."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    try:
        context_dir = spark.sparkContext.getCheckpointDir()
    except Exception:
        # sessions without a local SparkContext (e.g. remote clients)
        context_dir = None
    if context_dir:
        return context_dir.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    on_one_machine = spark.conf.get("spark.master", "local").split("[")[0] == "local"
    if not on_one_machine and warehouse.split(":")[0] in ("file", warehouse):
        raise ValueError(f"set spark.checkpoint.dir to a folder that all executors share; {warehouse} is local to each machine")
    return warehouse


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; runs never overwrite each other."""
    return f"{shared_root(spark)}/basketry/{job}/{uuid.uuid4().hex}"
