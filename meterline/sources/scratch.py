"""Intermediate tables in the folder that all machines of the cluster share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Whether Spark deletes a query's shuffle files when it ends, instead of when the driver next collects garbage.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder (`spark.checkpoint.dir`).

    A session that runs in one local process may have none; it then gets a temporary folder.
    On a cluster a missing setting is an error, as executors don't see each other's disks.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        named = spark.conf.get("spark.checkpoint.dir", None)
        if named is None and not context.master.startswith("local["):
            raise RuntimeError("spark.checkpoint.dir must name a folder that all executors share")
        context.setCheckpointDir(named or tempfile.mkdtemp(prefix="run-"))
    return context.getCheckpointDir()


def saved(df: DataFrame) -> DataFrame:
    """Write the frame as Parquet to the shared folder and read it back, which cuts its lineage.

    What was shuffled for it is not needed again, so its files go at once.
    """
    path, conf = f"{shared_folder(df.sparkSession)}/{uuid.uuid4().hex}", df.sparkSession.conf
    before = conf.get(CLEAN_UP, "false")
    conf.set(CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(CLEAN_UP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)
