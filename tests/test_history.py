"""Reports over past months: the tier bridge keeps its sums, the backtest equals a replay change by change."""

import calendar
import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterline.operators.evaluate import CATALOGUE
from meterline.plans import expansion, measures, retention
from meterline.sources.tables import read_tables
from tests.conftest import data_dir


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_tier_bridge_adds_up_to_the_cohort_bridge(spark, data):
    tiers = retention.cohort_mrr_by_tier(spark, data_dir(data)).cache()
    residual = "starting_mrr + new_mrr + expansion_mrr + migrated_in_mrr - migrated_out_mrr - contraction_mrr - churned_mrr - ending_mrr"
    assert tiers.where(F.expr(residual) != 0).count() == 0
    shared = ["starting_mrr", "new_mrr", "churned_mrr", "ending_mrr"]
    key = ["cohort_month", "month_index"]
    got = {tuple(r) for r in tiers.groupBy(*key).agg(*[F.sum(c) for c in shared]).collect()}
    whole = retention.mrr_bridge(spark, data_dir(data)).where("starting_mrr > 0 OR ending_mrr > 0")
    assert got == {tuple(r) for r in whole.select(*key, *shared).collect()}
    assert tiers.where("migrated_in_mrr > 0").count() > 0


def test_standing_measures_by_tier_and_period(spark):
    ask = lambda **kw: measures.evaluate_measures(spark, data_dir("sf0.001"), **kw)
    columns = ["active_mrr", "experiment_opps"]
    total = ask(by=[], measures=columns).first()
    tiers = ask(by=["contract_tier"], measures=columns).agg(*[F.sum(c) for c in columns]).first()
    assert tuple(tiers) == tuple(total)
    assert ask(by=[], measures=["as_of_date"], filters={"close_year": 2025}).first()[0] == dt.date(2025, 12, 31)
    with pytest.raises(ValueError, match="active_seats"):
        ask(by=["close_year"], measures=["active_seats"])


def test_every_quarter_is_read_at_its_own_date(spark):
    columns = ["as_of_date", "active_mrr", "active_customers", "nrr", "grr", "logo_retention"]
    ask = lambda **kw: measures.evaluate_measures(spark, data_dir("sf0.001"), measures=columns, **kw)
    card = measures.tier_quarter_scorecard(spark, data_dir("sf0.001")).where("contract_tier = 'PORTFOLIO' AND active_customers > 0")
    expected = {r[0]: tuple(r)[1:] for r in card.select("quarter", *columns).collect()}
    got = {r[0]: tuple(r)[1:] for r in ask(by=["close_quarter"]).where("as_of_date IS NOT NULL").collect()}
    assert len(expected) > 4 and {k: v[:3] for k, v in got.items()} == {k: v[:3] for k, v in expected.items()}
    assert all(v[3:] == pytest.approx(expected[k][3:]) for k, v in got.items() if v[3] is not None)
    sliced = ask(by=["region", "close_quarter"], filters={"close_year": 2025}).groupBy("close_quarter").agg(F.sum("active_mrr"))
    assert dict(map(tuple, sliced.collect())) == {f"Q{q} 2025": expected[f"Q{q} 2025"][1] for q in (1, 2, 3, 4)}
    # a year holding only its second quarters is read at the end of June
    assert {r[1] for r in ask(by=["close_year"], filters={"close_quarter": ["Q2 2024", "Q2 2025"]}).collect()} == {dt.date(2024, 6, 30), dt.date(2025, 6, 30)}


def test_only_the_families_of_the_measures_are_planned(spark):
    ask = lambda **kw: measures.evaluate_measures(spark, data_dir("sf0.001"), **kw)
    assert ask().columns == ["region", *[m for family in CATALOGUE.values() for m in family]]
    plan = ask(measures=["active_mrr"])._jdf.queryExecution().executedPlan().toString()
    assert "pricing_variant" not in plan and "win_probability" not in plan and "active_seats" not in plan


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_projection_equals_a_count_deal_by_deal(spark, data):
    location = data_dir(data)
    t = read_tables(spark, location)
    day = t.usage_snapshots.agg(F.max("recorded_date")).first()[0]
    deals = t.deals.withColumn("mrr", F.expr("round(realized_price / 12, 2)")).withColumn("until", F.expr("add_months(close_date, contract_term_months)")).collect()
    risk = {r.transaction_id: r.renewal_risk for r in expansion.renewal_risk(spark, location).collect()}
    live = lambda r, d: r.deal_stage == "closed_won" and r.contract_start_date and r.contract_end_date and r.contract_start_date <= d < r.contract_end_date
    got = expansion.mrr_projection(spark, location).orderBy("month_end").collect()
    assert len(got) == 12 and got[0].month_end > day
    for row in got:
        e = row.month_end
        ended = [r for r in deals if live(r, day) and r.contract_end_date <= e]
        scored = [r for r in ended if risk.get(r.transaction_id) is not None]
        opened = [r for r in deals if r.deal_stage == "open" and (r.deal_type or "").lower() not in ("renewal", "upgrade") and r.close_date and r.until and r.close_date <= e < r.until]
        assert row.contracted_mrr == sum(r.mrr for r in deals if live(r, e) and r.mrr is not None)
        assert row.renewal_mrr == pytest.approx(sum(float(r.mrr) * (1 - risk[r.transaction_id]) for r in scored))
        assert row.unscored_mrr == sum(r.mrr for r in ended if r not in scored)
        assert row.pipeline_mrr == pytest.approx(sum(float(r.mrr) * float(r.win_probability or 0) for r in opened))
        assert row.projected_mrr == pytest.approx(float(row.contracted_mrr) + row.renewal_mrr + row.pipeline_mrr)
