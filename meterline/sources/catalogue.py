"""Written tables under names in the session's catalogue, with the statistics that the planner reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def publish(spark: SparkSession, name: str, path: str, partitioned: bool = False) -> DataFrame:
    """Let ``name`` stand for the Parquet table under ``path``, and refresh its row and column statistics.

    An earlier entry of that name is replaced if its files lie outside the warehouse folder, where they stay untouched.
    A table that owns its files is never replaced.
    """
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} is a table or view of its own; choose another prefix")
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path, "parquet")
    if partitioned:
        spark.catalog.recoverPartitions(name)
    spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR ALL COLUMNS")
    return spark.table(name)
