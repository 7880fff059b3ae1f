"""Metering ingestion as a Structured Streaming job.

Each micro-batch of readings is reduced to the latest reading per account and
month end (latest ``received_at``, ties to the highest ``metric_id``), merged
with the current readings of the months it touches, and those months are
rewritten as a new version of two tables partitioned by month:

* ``readings``: the current reading of every (account, month end) with the
  reasons it is invalid, if any; every touched month gets a new folder;
* the fact table: the current readings without reasons.

Keeping invalid current readings in ``readings`` is what lets a late, invalid
correction remove a pair from the fact table. Only touched months are
rewritten, so a batch costs what its months hold, not the whole table. Every invalid
reading is appended once to ``quarantine`` with its reasons, also if a newer one has replaced it: the stream's
state holds back readings delivered before, so neither reruns nor the size of batches change what is quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators import quality as q
from meterline.operators.expansion import current_usage
from meterline.sources.tables import USAGE, USAGE_COLUMNS, read_tables, stream_table
from meterline.sources.versioned import Store, batch_version, standing_root

READINGS = "readings"
QUARANTINE = "quarantine"
REQUIRED = ["account_id", "recorded_date", "active_seats", "api_calls_count", "storage_gb"]


def usage_stream(spark: SparkSession, location: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_table(spark, location, "usage_snapshots", max_files_per_trigger)


def with_reasons(readings: DataFrame, known_accounts: DataFrame) -> DataFrame:
    """Readings with the sorted reasons they are invalid: NULLs, negative values, unknown account."""
    flagged = readings.join(known_accounts.withColumn("_known", F.lit(True)), "account_id", "left")
    reasons = F.array_sort(
        F.array_distinct(
            F.concat(
                q.violations(q.usage_rules()),
                F.array_compact(
                    F.array(
                        F.when(F.size(q.null_columns(REQUIRED)) > 0, F.lit("required_null")),
                        F.when(F.col("_known").isNull(), F.lit("unknown_account")),
                    )
                ),
            )
        )
    )
    return flagged.withColumn("reasons", reasons).drop("_known")


def apply_batch(store: Store, batch: DataFrame, batch_id: int, known_accounts: DataFrame) -> None:
    version = batch_version(store, batch_id)
    if version is None:
        return
    batch = batch.persist()
    fresh = current_usage(batch).withColumn("month", F.date_format("recorded_date", "yyyy-MM"))
    try:
        months = [r["month"] for r in fresh.select("month").distinct().collect()]
        if not months:
            return
        previous = store.read_partitioned(READINGS)
        merged = fresh
        if previous is not None:
            merged = previous.where(F.col("month").isin(*months)).select(*USAGE_COLUMNS, "month").unionByName(fresh)
        merged = merged.drop("month")
        current = current_usage(merged.select(*USAGE_COLUMNS)).withColumn("month", F.date_format("recorded_date", "yyyy-MM"))
        checked = with_reasons(current, known_accounts).persist()
        store.write(version, READINGS, checked.select(*USAGE_COLUMNS, "reasons", "month"), ["month"])
        store.append(version, QUARANTINE, with_reasons(batch, known_accounts).where(F.size("reasons") > 0))
        store.commit(version)
        checked.unpersist()
    finally:
        batch.unpersist()


def run(spark: SparkSession, location: str, target: str, max_files_per_trigger: int | None = None) -> Store:
    store = Store(spark, target)
    known = read_tables(spark, location).accounts.select("account_id").distinct()
    query = (
        usage_stream(spark, location, max_files_per_trigger)
        .dropDuplicates(["metric_id"])
        .writeStream.foreachBatch(lambda df, batch_id: apply_batch(store, df, batch_id, known))
        .option("checkpointLocation", f"{target.rstrip('/')}/_stream")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store


def usage_ingest_stream(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """The maintained usage fact table after ingesting every available reading; a rerun goes on where the last one stopped."""
    store = run(spark, location, target or standing_root(spark, "usage_ingest", location))
    return usage_fact(store)


def usage_fact(store: Store) -> DataFrame:
    """The valid current readings: the maintained usage fact table."""
    readings = store.read_partitioned(READINGS)
    if readings is None:
        return store.spark.createDataFrame([], USAGE)
    return readings.where(F.size("reasons") == 0).select(*USAGE_COLUMNS)
