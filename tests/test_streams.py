"""Streams end in the same state as the batch definitions, and a rerun changes nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from meterline.operators import expansion
from meterline.operators import quality as q
from meterline.sources.rulebook import read_rules, tier_table
from meterline.sources.tables import read_tables
from meterline.streaming import breach, crm_sync, usage_ingest
from tests.conftest import data_dir

LOCATION = "sf0.001"


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_usage_ingest_equals_valid_current_readings(spark, scratch):
    location = data_dir(LOCATION)
    got = usage_ingest.usage_ingest_stream(spark, location, target=scratch)
    t = read_tables(spark, location)
    cur = expansion.current_usage(t.usage_snapshots)
    known = t.accounts.select("account_id").distinct()
    valid = (
        cur.join(known, "account_id", "left_semi")
        .where(F.size(q.violations(q.usage_rules())) == 0)
        .where(F.size(q.null_columns(usage_ingest.REQUIRED)) == 0)
    )
    cols = ["metric_id", "account_id", "recorded_date"]
    assert _rows(got, cols) == _rows(valid, cols)
    again = usage_ingest.usage_fact(usage_ingest.run(spark, location, scratch))
    assert _rows(again, cols) == _rows(valid, cols)


def test_breach_stream_equals_brute_force(spark, scratch):
    location = data_dir(LOCATION)
    got = breach.sustained_breach_stream(spark, location, target=scratch)
    t = read_tables(spark, location)
    scored = expansion.scored(t.usage_snapshots, t.accounts, t.deals, tier_table(t.rulebook), read_rules(t.rulebook))
    over = scored.where(F.coalesce("_over", F.lit(False))).select("account_id", "recorded_date", "score")
    prev = over.select(
        "account_id", F.last_day(F.add_months("recorded_date", 1)).alias("recorded_date"), F.col("score").alias("score_prev_month")
    )
    expected = over.join(prev, ["account_id", "recorded_date"])
    cols = ["account_id", "recorded_date"]
    assert _rows(got, cols) == _rows(expected, cols)


def test_breach_stream_ignores_repeated_old_deliveries(spark, scratch):
    """A second delivery of the same readings, however old, changes nothing."""
    import os

    location, folder = data_dir(LOCATION), os.path.join(scratch, "tables")
    for name in ("accounts", "deals", "usage_snapshots", "rulebook"):
        spark.read.parquet(f"{location}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    cols, target = ["account_id", "recorded_date", "score"], os.path.join(scratch, "breach")
    first = _rows(breach.sustained_breach_stream(spark, folder, target=target), cols)
    spark.read.parquet(f"{location}/usage_snapshots.parquet").where("recorded_date < '2025-06-01'").write.mode("append").parquet(
        f"{folder}/usage_snapshots.parquet"
    )
    assert _rows(breach.sustained_breach_stream(spark, folder, target=target), cols) == first != []


def test_correction_withdraws_a_published_breach(spark, scratch):
    import os

    location, folder = data_dir(LOCATION), os.path.join(scratch, "tables")
    for name in ("accounts", "deals", "usage_snapshots", "rulebook"):
        spark.read.parquet(f"{location}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    target = os.path.join(scratch, "breach")
    cols = ["account_id", "recorded_date", "score", "score_prev_month"]
    first = _rows(breach.sustained_breach_stream(spark, folder, target=target), cols)
    account, month = first[0][:2]
    hit = (F.col("account_id") == account) & (F.col("recorded_date") == F.lit(month))
    late = spark.read.parquet(f"{location}/usage_snapshots.parquet").where(hit).limit(1)
    corrected = {"metric_id": F.col("metric_id") + 10**9, "active_seats": F.lit(0), "api_calls_count": F.lit(0).cast("long"), "received_at": F.expr("received_at + INTERVAL 1000 DAYS")}
    late.withColumns(corrected).withColumn("storage_gb", F.lit(0).cast("decimal(12,2)")).write.mode("append").parquet(f"{folder}/usage_snapshots.parquet")
    got = _rows(breach.sustained_breach_stream(spark, folder, target=target), cols)
    gone = set(first) - set(got)
    assert (account, month) in {r[:2] for r in gone} and len(gone) <= 2 and set(got) < set(first)


def test_replayed_batch_and_repeated_changes_are_logged_once(spark, scratch):
    import os

    location, folder = data_dir(LOCATION), os.path.join(scratch, "tables")
    for name in ("deals", "deal_changes", "stage_map", "rulebook"):
        spark.read.parquet(f"{location}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    store = crm_sync.run(spark, folder, os.path.join(scratch, "sync"))
    keys = ["kind", "change_id"]
    logged, t = _rows(store.read_log(crm_sync.LOG), keys), read_tables(spark, folder)
    crm_sync.apply_batch(store, t.deal_changes, t.stage_map, read_rules(t.rulebook), 0, 0)
    assert _rows(store.read_log(crm_sync.LOG), keys) == logged != []
    spark.read.parquet(f"{location}/deal_changes.parquet").write.mode("append").parquet(f"{folder}/deal_changes.parquet")
    assert _rows(crm_sync.run(spark, folder, os.path.join(scratch, "sync")).read_log(crm_sync.LOG), keys) == logged


def test_news_of_several_accounts_are_told_apart_and_recent_months_remembered():
    import json
    from types import SimpleNamespace

    import pandas as pd

    def delivered(*readings):
        rows = [{"metric_id": metric, "account_id": account, "recorded_date": pd.Timestamp(2025, month, 28).date(), "received_at": pd.Timestamp(2026, 1, day)} for metric, account, month, day in readings]
        return pd.DataFrame(rows).reindex(columns=breach.USAGE.names)

    def news(*frames):
        return [m for out in breach.pass_on_news((0,), iter(frames), state) for m in out["metric_id"]]

    state = SimpleNamespace(exists=False, get=None)
    state.update = lambda value: state.__dict__.update(exists=True, get=value)
    assert news(delivered((1, 7, 1, 5), (2, 8, 1, 3), (3, 8, 1, 4), (4, 7, 1, 4)), delivered((3, 8, 1, 4), (5, 8, 1, 4))) == [1, 3, 5]
    assert news(delivered((5, 8, 1, 4), (6, 7, 1, 5), *((10 + m, 7, m, 1) for m in range(2, 9)))) == [6, *range(12, 19)]
    assert json.loads(state.get[0])[0] == [7] * 6 + [8]
