"""Sustained capacity breach from a stream of usage readings.

Each micro-batch appends the latest reading that it brings of every account's months to a log, where a state of each account's recent
months holds back those that repeat or are older than the one already passed on. When a run has taken in all that
arrived, it publishes two tables together: the current reading per account and month end, and the account-months that complete a
breach. They are scored against the contract and tier of the day, which may change any score, so the
table of breaches is written anew and a correction withdraws its rows. Neither the order of delivery, nor the age of a
reading, nor a restart can change it. Readings published before are merged with the log's later ones only.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from meterline.operators import expansion as xp
from meterline.sources.rulebook import read_rules, tier_table
from meterline.sources.tables import USAGE, Tables, read_tables
from meterline.sources.versioned import Store, new_version, standing_root
from meterline.streaming.usage_ingest import usage_stream

#: Months remembered of every account, and parts into which accounts are dealt; a stream's parts can't change later.
STATE_MONTHS, PARTS = 6, 1 << 14
LOG = "reading_log"
READINGS = "current_readings"
BREACHES = "breaches"
STATE_SCHEMA = "months string"

# The state function runs in Python workers; ship it by value so the
# workers need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def pass_on_news(_key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Pass on the latest reading of each account's months, unless a remembered one is as new.

    Accounts are handled a part at a time, as every call costs more than the readings of one account. Columns of the
    state are account, month end, time received and reading, sorted by the first two.
    """
    held = np.array(json.loads(state.get[0]) if state.exists else [[]] * 4, np.int64)
    for pdf in batches:
        if pdf.empty:
            continue
        times = [pd.to_datetime(pdf[c]).to_numpy("datetime64[ns]").view(np.int64) for c in ("recorded_date", "received_at")]
        both = np.concatenate([held, [pdf["account_id"].to_numpy(np.int64), *times, pdf["metric_id"].to_numpy(np.int64)]], axis=1)
        order = np.lexsort((-np.arange(both.shape[1]), *both[::-1]))
        months = both[:2, order]
        latest = order[np.append((months[:, 1:] != months[:, :-1]).any(axis=0), True)]
        yield pdf.iloc[np.sort(latest[latest >= held.shape[1]]) - held.shape[1]][USAGE.names]
        held = both[:, latest]
    later = np.searchsorted(held[0], held[0], "right") - np.arange(held.shape[1])
    state.update((json.dumps(held[:, later <= STATE_MONTHS].tolist()),))


def run(spark: SparkSession, location: str, target: str) -> Store:
    """Log every reading that has arrived, publish the result and stop; rerunning resumes from the stream checkpoint."""
    store = Store(spark, target)

    def sink(batch: DataFrame, _batch_id: int) -> None:
        version = new_version()
        store.append(version, LOG, batch)
        store.commit(version)

    readings = usage_stream(spark, location).where("account_id IS NOT NULL AND recorded_date IS NOT NULL").select(*USAGE.names)
    parts = readings.withColumn("part", F.pmod(F.xxhash64("account_id"), F.lit(PARTS)))
    news = parts.groupBy("part").applyInPandasWithState(pass_on_news, USAGE, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    query = news.writeStream.foreachBatch(sink).option("checkpointLocation", f"{target.rstrip('/')}/_stream_by_part").trigger(availableNow=True).start()
    query.awaitTermination()
    publish(store, location)
    return store


def publish(store: Store, location: str) -> None:
    """Write the current readings and today's breaches as one version."""
    before = next((v for v in reversed(store.committed()) if store.has(BREACHES, v)), None)
    log = store.read_log(LOG)
    readings = store.spark.createDataFrame([], USAGE) if log is None else log.where(F.col("version") > F.lit(before or "")).drop("version")
    if before:
        readings = readings.unionByName(store.read(READINGS, before))
    version = new_version()
    store.write(version, READINGS, xp.current_usage(readings))
    store.write(version, BREACHES, breaches(store.read(READINGS, version), read_tables(store.spark, location)))
    store.commit(version)


def breaches(readings: DataFrame, t: Tables) -> DataFrame:
    """Account-months whose score and the previous month's are both at or over the threshold, from one reading per account and month end."""
    context = xp.score_context(t.usage_snapshots, t.accounts, t.deals, tier_table(t.rulebook))
    over = xp.score_readings(readings, context, read_rules(t.rulebook)).where("_over").select("account_id", "recorded_date", "score")
    next_month = F.last_day(F.add_months("recorded_date", 1)).alias("recorded_date")
    return over.join(over.select("account_id", next_month, F.col("score").alias("score_prev_month")), ["account_id", "recorded_date"])


def sustained_breach_stream(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """The published breaches after taking in every available reading; a rerun goes on where the last one stopped."""
    return run(spark, location, target or standing_root(spark, "breach_stream", location)).read(BREACHES)
