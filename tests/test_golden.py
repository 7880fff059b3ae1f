"""Hand-checked cases with small frames built in the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from meterline.operators import expansion, ordering
from meterline.operators.ledger import deal_economics
from meterline.sources.rulebook import tier_table


STAGES = [("discovery", "open"), ("closed won", "closed_won"), ("closed lost", "closed_lost")]


def test_global_positions_match_single_task_windows(spark):
    from pyspark.sql.window import Window

    df = spark.range(0, 500).select(
        F.col("id"), (F.col("id") % 37).alias("v"), (F.col("id") % 5).cast("string").alias("g"), (F.col("id") * 3 % 11).alias("x")
    )
    order = [F.col("v").desc(), F.col("id").asc()]
    big = ordering.positions(df, order, row_number="rn", rank="rk", running_sum=(F.col("x"), "cum"))
    w = Window.orderBy(*order)
    small = df.select(
        "id",
        F.row_number().over(w).alias("rn"),
        F.rank().over(w).alias("rk"),
        F.sum("x").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
    )
    assert sorted(map(tuple, big.select("id", "rn", "rk", "cum").collect())) == sorted(map(tuple, small.collect()))
    within = ordering.ranks_from_counts(df, ["g"], "v", "r")
    expect = df.select("id", F.rank().over(Window.partitionBy("g").orderBy(F.col("v").desc())).alias("r"))
    assert sorted(map(tuple, within.select("id", "r").collect())) == sorted(map(tuple, expect.collect()))
    some = df.withColumn("d", F.when(F.col("id") % 7 > 0, F.col("x").cast("decimal(24,2)")))
    shares = ordering.percent_ranks(some, "id", {"pv": F.col("v").cast("double"), "pd": F.col("d")})
    expect = some.select("*", *[F.percent_rank().over(Window.orderBy(c)).alias(n) for c, n in (("v", "pv"), ("d", "pd"))])
    assert sorted(shares.collect(), key=lambda r: r.id) == sorted(expect.collect(), key=lambda r: r.id)
    assert ordering.percent_ranks(some.limit(1), "id", {"p": F.col("v")}).first()["p"] == 0


def test_coterm_running_max_splits_hot_accounts(spark):
    from meterline.operators.rules import coterm_addons
    from meterline.sources.tables import read_tables
    from tests.conftest import data_dir

    deals = read_tables(spark, data_dir("sf0.01")).deals
    cols = ["transaction_id", "parent_transaction_id", "new_end_date", "new_term_months", "changed"]
    got = sorted(map(tuple, coterm_addons(deals).select(*cols).collect()))
    won = deals.where("deal_stage = 'closed_won'")
    parents = won.where("deal_type <> 'expansion' AND contract_start_date IS NOT NULL").alias("p")
    pairs = won.where("deal_type = 'expansion'").alias("a").join(
        parents, F.expr("a.account_id = p.account_id AND p.contract_start_date <= a.close_date AND p.contract_end_date > a.close_date")
    )
    best = pairs.groupBy("a.transaction_id").agg(F.max(F.struct("p.contract_end_date", "p.transaction_id")).alias("best"))
    assert [(r[0], r[1]) for r in got] == sorted(map(tuple, best.select("transaction_id", "best.transaction_id").collect()))
    assert got


def test_evaluate_totals_agree_with_the_unsliced_families(spark):
    from meterline.operators.evaluate import evaluate
    from meterline.sources.tables import read_tables
    from tests.conftest import data_dir

    t = read_tables(spark, data_dir("sf0.01"))
    tiers = tier_table(t.rulebook)
    by_region = evaluate(t.deals, t.accounts, t.usage_snapshots, tiers, ["region"])
    total = evaluate(t.deals, t.accounts, t.usage_snapshots, tiers, [])
    sums = by_region.agg(F.sum("booked_acv"), F.sum("active_mrr"), F.sum("active_seats"), F.sum("deals")).first()
    one = total.first()
    assert sums[0] == one["booked_acv"]
    assert sums[1] == one["active_mrr"]
    assert sums[2] == one["active_seats"]
    assert sums[3] == one["deals"]
    starter = evaluate(t.deals, t.accounts, t.usage_snapshots, tiers, ["contract_tier"], filters={"contract_tier": "Starter"})
    assert [r["contract_tier"] for r in starter.collect()] == ["Starter"]


def test_matched_pairs_have_one_twin_per_arm(spark):
    from meterline.operators import rules
    from meterline.sources.tables import read_tables
    from tests.conftest import data_dir

    t = read_tables(spark, data_dir("odd"))
    pairs = rules.matched_pair_assignment(t.accounts, t.deals).groupBy("block", "pair_no").agg(
        F.count("*").alias("n"), F.count_distinct("arm").alias("arms"), F.max(F.col("arm") == "control").alias("has_control")
    )
    assert pairs.where("n > 2 OR (n = 2 AND arms <> 2) OR NOT has_control").count() == 0


def test_filters_pick_rows_and_close_dates_leave_standing_measures_alone(spark):
    from meterline.plans.measures import evaluate_measures
    from tests.conftest import data_dir

    columns = ["active_mrr", "live_contracted_seats"]
    ask = lambda **kw: {r["region"]: tuple(r)[1:] for r in evaluate_measures(spark, data_dir("sf0.001"), measures=columns, **kw).collect()}
    everything = ask()
    region = next(r for r in everything if r)
    assert ask(filters={"region": region}) == {region: everything[region]}
    dated = ask(filters={"close_year": 2026})
    assert {r: v for r, v in dated.items() if v[0] is not None} == {r: v for r, v in everything.items() if v[0] is not None}


def test_hot_keys_are_split_and_only_their_lookup_rows_repeated(spark):
    from meterline.functions.columns import spread_join

    facts = spark.range(900).select(F.col("id").alias("transaction_id"), F.when(F.col("id") < 600, 1).when(F.col("id") < 890, F.col("id")).alias("account_id"))
    lookup = spark.createDataFrame([(1, "a"), (700, "b"), (5000, "c")], "account_id long, name string")
    got = spread_join(facts, lookup, ["account_id"], hot_rows=50)
    expected = facts.join(lookup, "account_id", "left")
    assert sorted(map(str, got.select("transaction_id", "account_id", "name").collect())) == sorted(map(str, expected.select("transaction_id", "account_id", "name").collect()))
