"""Hourly CRM sync as a Structured Streaming job.

Changes delivered before are held back by the stream's own state. Each micro-batch is
normalised and validated, its exceptions are appended to the audit log, and its accepted changes to a change log. The ledger is merge-on-read: the latest compacted
snapshot merged with the changes logged after it. Every ``compact_every``
batches the merged ledger is written as a new snapshot, so a batch costs what
it holds, not the size of the ledger.

The merge is a maximum over a total order (see :mod:`meterline.operators.crm`),
so duplicates, stale replays, any batching, merging a change twice and a replay
after a crash all give the same ledger. A crash before a commit marker leaves
an invisible version; after it, the version's name tells that the batch is done, so nothing is logged twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators import crm
from meterline.sources.rulebook import read_rules
from meterline.sources.tables import read_tables, stream_table
from meterline.sources.versioned import Store, batch_version, new_version, standing_root

LEDGER = "ledger"
CHANGES = "accepted_changes"
LOG = "exception_log"
COMPACT_EVERY = 24


def change_stream(spark: SparkSession, location: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The change feed read as a stream with its declared schema, every change once."""
    return stream_table(spark, location, "deal_changes", max_files_per_trigger).dropDuplicates(["change_id"])


def seed_ledger(store: Store, deals: DataFrame) -> None:
    """Publish the ledger snapshot as the first version, unless the store already holds one."""
    if store.latest() is None:
        version = new_version()
        store.write(version, LEDGER, crm.merge(crm.ledger_candidates(deals)))
        store.commit(version)


def _snapshot_version(store: Store) -> str | None:
    """The latest committed version that wrote a ledger snapshot."""
    snapshots = [v for v in store.committed() if store.has(LEDGER, v)]
    return snapshots[-1] if snapshots else None


def current_ledger(store: Store) -> DataFrame:
    """The latest snapshot merged with every accepted change logged after it."""
    base = _snapshot_version(store)
    snapshot = store.read(LEDGER, base)
    changes = store.read_log(CHANGES)
    if changes is None:
        return snapshot
    later = changes.where(F.col("version") > F.lit(base)).drop("version")
    return crm.merge(crm.snapshot_candidates(snapshot).unionByName(later))


def apply_batch(store: Store, batch: DataFrame, stage_map: DataFrame, rules, batch_id: int, compact_every: int) -> None:
    """Log one micro-batch's accepted changes and exceptions; compact the ledger every few batches."""
    version = batch_version(store, batch_id)
    if version is None:
        return
    normalised = crm.normalise(batch, stage_map).persist()
    try:
        store.append(version, CHANGES, crm.change_candidates(normalised))
        store.append(version, LOG, crm.exception_log(normalised, rules))
        store.commit(version)
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact(store)
    finally:
        normalised.unpersist()


def compact(store: Store) -> None:
    """Write the merged ledger as a new snapshot version."""
    version = new_version()
    store.write(version, LEDGER, current_ledger(store))
    store.commit(version)


def run(
    spark: SparkSession,
    location: str,
    target: str,
    max_files_per_trigger: int | None = None,
    compact_every: int = COMPACT_EVERY,
) -> Store:
    """Process every available change and stop; rerunning resumes from the stream checkpoint."""
    t = read_tables(spark, location)
    store = Store(spark, target)
    seed_ledger(store, t.deals)
    rules = read_rules(t.rulebook)
    query = (
        change_stream(spark, location, max_files_per_trigger)
        .writeStream.foreachBatch(lambda df, batch_id: apply_batch(store, df, t.stage_map, rules, batch_id, compact_every))
        .option("checkpointLocation", f"{target.rstrip('/')}/_stream")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store


def crm_deal_sync(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """The deal ledger after syncing every change of the feed; a rerun goes on where the last one stopped."""
    store = run(spark, location, target or standing_root(spark, "crm_sync", location))
    return current_ledger(store).select(*crm.UPSERT_COLUMNS)
