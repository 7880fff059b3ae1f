"""Post-stratified read of the list-price A/B test.

Within a segment (a tier, or a region for the sliced measures) the strata are
deal types. Each stratum is weighted by the control arm's exposure
(w = control opportunities / total control opportunities) and, for prices, by
the control arm's won seats (v). Both arms use the control weights, so a
different deal mix in the test arm cannot masquerade as a price response.

The only pass over the ledger is one partial-and-final hash aggregate into
cells (segment x deal type x arm); everything after works on a few dozen rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meterline.functions.columns import TIERS, WON, live_at, ratio
from meterline.operators import ordering

ARMS = ("control", "test")
Z_95 = 1.96
ADOPT_AT = 0.05

CELL_VALUES = ["opportunities", "won_seats", "revenue", "gross_margin", "wins", "mean_seats", "var_seats"]


def experiment_rows(deals: DataFrame) -> DataFrame:
    """Ledger rows in either arm of a known tier, any stage, values compared as stored."""
    return deals.where(F.col("pricing_variant").isin(*ARMS) & F.col("contract_tier").isin(*TIERS))


def _cell_aggs() -> list[Column]:
    won = f"deal_stage = '{WON}'"
    seats0 = f"CAST(CASE WHEN {won} THEN contracted_seats ELSE 0 END AS DOUBLE)"
    return [
        F.expr(e)
        for e in (
            "count(1) AS opportunities",
            f"count_if({won}) AS wins",
            f"CAST(coalesce(sum(CASE WHEN {won} THEN CAST(contracted_seats AS BIGINT) END), 0) AS BIGINT) AS won_seats",
            f"CAST(coalesce(sum(CASE WHEN {won} THEN realized_price END), 0) AS DECIMAL(24,2)) AS revenue",
            f"CAST(coalesce(sum(CASE WHEN {won} THEN realized_price - unit_cost END), 0) AS DECIMAL(24,2)) AS gross_margin",
            f"avg({seats0}) AS mean_seats",
            f"coalesce(var_samp({seats0}), 0.0D) AS var_seats",
        )
    ]


def cells(rows: DataFrame, segment: list[str], stratum: str = "deal_type") -> DataFrame:
    """One row per (segment, stratum, arm) with counts, won seats, revenue, margin, seat mean and variance.

    A row that is not won contributes zero seats; a one-row cell has variance 0.
    """
    return rows.groupBy(*segment, stratum, "pricing_variant").agg(*_cell_aggs())


def account_totals(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Additive cell values per account, ``keys``, deal type and arm: few rows, however many deals an account has."""
    seat_rows = F.expr(f"count(CASE WHEN deal_stage = '{WON}' THEN contracted_seats ELSE 0 END) AS seat_rows")
    return rows.groupBy("account_id", *keys, "deal_type", "pricing_variant").agg(*_cell_aggs()[:5], seat_rows)


def cells_from_totals(totals: DataFrame, segment: list[str]) -> DataFrame:
    """Cells of ``segment`` summed from account totals; totals hold no variance, so it is NULL."""
    return totals.groupBy(*segment, "deal_type", "pricing_variant").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("opportunities", "wins", "won_seats")],
        *[F.sum(c).cast("decimal(24,2)").alias(c) for c in ("revenue", "gross_margin")],
        ratio(F.sum("won_seats"), F.sum("seat_rows")).alias("mean_seats"),
        F.lit(None).cast("double").alias("var_seats"),
    )


def arm_totals(cells_df: DataFrame, segment: list[str]) -> DataFrame:
    """Each arm's totals over all cells of a segment, without strata."""
    names = {"opps": "opportunities", "won": "wins", "seats": "won_seats", "acv": "revenue", "gm": "gross_margin"}
    return cells_df.groupBy(*segment).agg(
        *[
            F.coalesce(F.sum(F.when(F.col("pricing_variant") == a, F.col(c))), F.lit(0)).alias(f"{a}_{short}")
            for a in ARMS
            for short, c in names.items()
        ]
    )


def experiment_cells(deals: DataFrame) -> DataFrame:
    return cells(experiment_rows(deals), ["contract_tier"])


def paired(cells_df: DataFrame, segment: list[str], stratum: str = "deal_type") -> DataFrame:
    """Arms side by side; strata with won seats in both arms; control exposure and seat weights."""
    wide = cells_df.groupBy(*segment, stratum).agg(
        *[F.expr(f"max(CASE WHEN pricing_variant = '{a}' THEN {c} END) AS {a}_{c}") for a in ARMS for c in CELL_VALUES]
    )
    kept = wide.where((F.col("control_won_seats") > 0) & (F.col("test_won_seats") > 0))
    seg = Window.partitionBy(*segment)
    return kept.withColumns(
        {
            "exposure_weight": F.col("control_opportunities").cast("double")
            / F.sum("control_opportunities").over(seg).cast("double"),
            "seat_weight": F.col("control_won_seats").cast("double")
            / F.sum("control_won_seats").over(seg).cast("double"),
        }
    )


def paired_strata(deals: DataFrame) -> DataFrame:
    p = paired(experiment_cells(deals), ["contract_tier"])
    return p.select(
        "contract_tier",
        "deal_type",
        *[f"{a}_{c}" for c in ("opportunities", "won_seats", "revenue", "gross_margin", "wins", "mean_seats", "var_seats") for a in ARMS],
        "exposure_weight",
        "seat_weight",
    )


def estimates_wide(paired_df: DataFrame, segment: list[str]) -> DataFrame:
    """Per segment, both arms' stratified quantity, price, variance, margin, revenue and win rate."""
    aggs = []
    for a in ARMS:
        n = f"CAST({a}_opportunities AS DOUBLE)"
        aggs += [
            f"CAST(sum({a}_opportunities) AS BIGINT) AS {a}_opportunities",
            f"CAST(sum({a}_won_seats) AS BIGINT) AS {a}_won_seats",
            f"sum(exposure_weight * {a}_mean_seats) AS {a}_quantity",
            f"sum(seat_weight * CAST({a}_revenue AS DOUBLE) / CAST({a}_won_seats AS DOUBLE)) AS {a}_price_per_seat",
            f"sum(exposure_weight * exposure_weight * {a}_var_seats / {n}) AS {a}_quantity_var",
            f"sum(exposure_weight * CAST({a}_gross_margin AS DOUBLE) / {n}) AS {a}_gm_per_opp",
            f"sum(exposure_weight * CAST({a}_revenue AS DOUBLE) / {n}) AS {a}_revenue_per_opp",
            f"sum(exposure_weight * CAST({a}_wins AS DOUBLE) / {n}) AS {a}_win_rate",
        ]
    return paired_df.groupBy(*segment).agg(*[F.expr(e) for e in aggs])


ESTIMATE_VALUES = [
    "opportunities",
    "won_seats",
    "quantity",
    "price_per_seat",
    "quantity_var",
    "gm_per_opp",
    "revenue_per_opp",
    "win_rate",
]


def tier_estimates(deals: DataFrame) -> DataFrame:
    return estimates_wide(paired(experiment_cells(deals), ["contract_tier"]), ["contract_tier"])


def long_form(wide: DataFrame, segment: list[str]) -> DataFrame:
    """One row per segment and arm from the wide estimates."""
    arms = F.array(
        *[
            F.struct(F.lit(a).alias("pricing_variant"), *[F.col(f"{a}_{c}").alias(c) for c in ESTIMATE_VALUES])
            for a in ARMS
        ]
    )
    return wide.select(*segment, F.inline(arms))


def stratified_estimates(deals: DataFrame) -> DataFrame:
    return long_form(tier_estimates(deals), ["contract_tier"])


def changes(wide: DataFrame) -> dict[str, Column]:
    """Price and quantity change, elasticity and the delta-method bounds of the quantity change."""
    price_change = F.col("test_price_per_seat") / F.col("control_price_per_seat") - 1
    qratio = F.col("test_quantity") / F.col("control_quantity")
    se = F.sqrt(
        F.col("test_quantity_var") / F.pow(F.col("test_quantity"), 2)
        + F.col("control_quantity_var") / F.pow(F.col("control_quantity"), 2)
    )
    return {
        "price_change": price_change,
        "quantity_change": qratio - 1,
        "q_lo": F.exp(F.log(qratio) - F.lit(Z_95) * se) - 1,
        "q_hi": F.exp(F.log(qratio) + F.lit(Z_95) * se) - 1,
    }


def with_changes(wide: DataFrame) -> DataFrame:
    out = wide.withColumns(changes(wide))
    pc = F.col("price_change")
    nz = F.when(pc != 0, pc)
    lo = F.col("q_lo") / nz
    hi = F.col("q_hi") / nz
    return out.withColumns(
        {
            "elasticity": F.col("quantity_change") / nz,
            "elasticity_ci_lo": F.least(lo, hi),
            "elasticity_ci_hi": F.greatest(lo, hi),
            "volume_effect": F.when(F.col("q_hi") < 0, F.lit("significant decline"))
            .when(F.col("q_lo") > 0, F.lit("significant increase"))
            .otherwise(F.lit("not significant")),
        }
    )


def elasticity_intervals(deals: DataFrame, tiers: DataFrame) -> DataFrame:
    design = F.broadcast(tiers.select("contract_tier", F.col("elasticity_coefficient").cast("double").alias("design_elasticity")))
    return (
        with_changes(tier_estimates(deals))
        .join(design, "contract_tier", "left")
        .select(
            "contract_tier",
            "price_change",
            "quantity_change",
            "elasticity",
            "elasticity_ci_lo",
            "elasticity_ci_hi",
            "design_elasticity",
            "volume_effect",
        )
    )


def pooled_rates(rows: DataFrame, segment: list[str]) -> DataFrame:
    """Unstratified per-arm totals over all experiment rows of a segment."""
    arm = F.col("pricing_variant")
    won = F.col("deal_stage") == F.lit(WON)
    aggs = []
    for a in ARMS:
        in_arm = arm == a
        aggs += [
            F.count_if(in_arm).alias(f"{a}_opps"),
            F.count_if(in_arm & won).alias(f"{a}_won"),
            F.coalesce(F.sum(F.when(in_arm & won, F.col("contracted_seats").cast("bigint"))), F.lit(0))
            .cast("bigint")
            .alias(f"{a}_seats"),
            F.coalesce(F.sum(F.when(in_arm & won, F.col("realized_price"))), F.lit(0)).cast("decimal(24,2)").alias(f"{a}_acv"),
            F.coalesce(F.sum(F.when(in_arm & won, F.col("realized_price") - F.col("unit_cost"))), F.lit(0))
            .cast("decimal(24,2)")
            .alias(f"{a}_gm"),
            F.avg(F.when(in_arm, F.when(won, F.col("contracted_seats")).otherwise(0)).cast("double")).alias(f"{a}_mean_seats"),
        ]
    return rows.groupBy(*segment).agg(*aggs)


def pooled_gap_pp() -> Column:
    return F.lit(100.0) * (ratio(F.col("test_won"), F.col("test_opps")) - ratio(F.col("control_won"), F.col("control_opps")))


def win_rate_check(deals: DataFrame) -> DataFrame:
    rows = experiment_rows(deals)
    pooled = pooled_rates(rows, ["contract_tier"]).select(
        "contract_tier", pooled_gap_pp().alias("pooled_gap_pp")
    )
    est = tier_estimates(deals).select(
        "contract_tier", (F.lit(100.0) * (F.col("test_win_rate") - F.col("control_win_rate"))).alias("stratified_gap_pp")
    )
    return est.join(pooled, "contract_tier", "left").select("contract_tier", "stratified_gap_pp", "pooled_gap_pp")


def verdict(test: Column, control: Column) -> Column:
    return (
        F.when(test < control, F.lit("REJECT - margin dilutive"))
        .when(test >= control * F.lit(1 + ADOPT_AT), F.lit("ADOPT"))
        .when(test.isNotNull() & control.isNotNull(), F.lit("ADOPT - marginal"))
    )


def margin_rows(wide: DataFrame) -> DataFrame:
    """Per-tier margin read plus a portfolio row weighted by control opportunities."""
    c, t = F.col("control_gm_per_opp"), F.col("test_gm_per_opp")
    tiers = wide.select(
        "contract_tier",
        F.lit(0).alias("_portfolio"),
        "control_opportunities",
        "test_opportunities",
        "control_won_seats",
        "test_won_seats",
        c.alias("control_gm_per_opp"),
        t.alias("test_gm_per_opp"),
        (F.try_divide(t, c) - 1).alias("gm_uplift"),
        F.try_divide(c, F.col("control_revenue_per_opp")).alias("control_gm_pct"),
        F.try_divide(t, F.col("test_revenue_per_opp")).alias("test_gm_pct"),
        verdict(t, c).alias("recommendation"),
    )
    n = F.col("control_opportunities").cast("double")
    portfolio = wide.groupBy().agg(
        F.sum("control_opportunities").cast("bigint").alias("control_opportunities"),
        F.sum("test_opportunities").cast("bigint").alias("test_opportunities"),
        F.sum("control_won_seats").cast("bigint").alias("control_won_seats"),
        F.sum("test_won_seats").cast("bigint").alias("test_won_seats"),
        F.sum(c * n).alias("_c"),
        F.sum(t * n).alias("_t"),
        F.sum(n).alias("_n"),
        F.count(F.lit(1)).alias("_tiers"),
    ).where(F.col("_tiers") > 0)
    portfolio = portfolio.select(
        F.lit("PORTFOLIO").alias("contract_tier"),
        F.lit(1).alias("_portfolio"),
        "control_opportunities",
        "test_opportunities",
        "control_won_seats",
        "test_won_seats",
        F.try_divide(F.col("_c"), F.col("_n")).alias("control_gm_per_opp"),
        F.try_divide(F.col("_t"), F.col("_n")).alias("test_gm_per_opp"),
        (F.try_divide(F.col("_t"), F.col("_c")) - 1).alias("gm_uplift"),
        F.lit(None).cast("double").alias("control_gm_pct"),
        F.lit(None).cast("double").alias("test_gm_pct"),
        F.lit("see per-tier rows").alias("recommendation"),
    )
    return tiers.unionByName(portfolio)


def materialized_estimates(deals: DataFrame) -> DataFrame:
    """Per-tier estimates written once to the checkpoint folder.

    The frame has one row per tier but feeds several branches of a report; without
    this each branch would rescan the ledger.
    """
    return ordering.materialize(tier_estimates(deals))


def margin_verdict(deals: DataFrame) -> DataFrame:
    return margin_rows(materialized_estimates(deals)).select(
        "contract_tier", "control_gm_per_opp", "test_gm_per_opp", "gm_uplift", "control_gm_pct", "test_gm_pct", "recommendation"
    )


def price_elasticity_report(deals: DataFrame, tiers: DataFrame) -> DataFrame:
    """The headline price-test read: tiers by rank, then the portfolio row."""
    wide = with_changes(materialized_estimates(deals))
    margin = margin_rows(wide)
    per_tier = wide.select(
        "contract_tier",
        "control_price_per_seat",
        "test_price_per_seat",
        "price_change",
        "quantity_change",
        "elasticity",
        "elasticity_ci_lo",
        "elasticity_ci_hi",
        "volume_effect",
        (F.lit(100.0) * (F.col("test_win_rate") - F.col("control_win_rate"))).alias("_gap"),
    )
    card = F.broadcast(tiers.select("contract_tier", "tier_rank", F.col("elasticity_coefficient").cast("double").alias("_design")))
    joined = margin.join(per_tier, "contract_tier", "left").join(card, "contract_tier", "left")
    tier_row = F.col("_portfolio") == 0

    def on_tier(c: Column) -> Column:
        return F.when(tier_row, c)

    out = joined.select(
        "contract_tier",
        F.col("control_opportunities").cast("bigint").alias("control_opps"),
        F.col("test_opportunities").cast("bigint").alias("test_opps"),
        F.col("control_won_seats").cast("bigint").alias("control_seats"),
        F.col("test_won_seats").cast("bigint").alias("test_seats"),
        on_tier(F.round("control_price_per_seat", 2)).alias("control_eur_per_seat"),
        on_tier(F.round("test_price_per_seat", 2)).alias("test_eur_per_seat"),
        on_tier(F.round(F.col("price_change") * 100, 1)).alias("pct_price_change"),
        on_tier(F.round(F.col("quantity_change") * 100, 1)).alias("pct_quantity_change"),
        on_tier(F.round("elasticity", 2)).alias("elasticity"),
        on_tier(F.round("elasticity_ci_lo", 2)).alias("elasticity_ci_lo"),
        on_tier(F.round("elasticity_ci_hi", 2)).alias("elasticity_ci_hi"),
        on_tier(F.round("_design", 2)).alias("design_elasticity"),
        on_tier(F.col("volume_effect")).alias("volume_effect"),
        on_tier(F.round("_gap", 1)).alias("win_rate_gap_pp"),
        F.round("control_gm_per_opp", 0).alias("control_gm_per_opp"),
        F.round("test_gm_per_opp", 0).alias("test_gm_per_opp"),
        F.round(F.col("gm_uplift") * 100, 1).alias("gm_uplift_pct"),
        on_tier(F.round(F.col("control_gm_pct") * 100, 1)).alias("control_gm_pct"),
        on_tier(F.round(F.col("test_gm_pct") * 100, 1)).alias("test_gm_pct"),
        "recommendation",
        "_portfolio",
        "tier_rank",
    )
    return out.orderBy("_portfolio", F.col("tier_rank").asc_nulls_last(), "contract_tier").drop("_portfolio", "tier_rank")


def experiment_arm_summary(deals: DataFrame) -> DataFrame:
    wide = materialized_estimates(deals)
    long = long_form(wide, ["contract_tier"])
    base = wide.select("contract_tier", F.col("control_price_per_seat").alias("_cp"), F.col("control_quantity").alias("_cq"))
    return long.join(base, "contract_tier").select(
        "contract_tier",
        "pricing_variant",
        "opportunities",
        "won_seats",
        "price_per_seat",
        "quantity",
        "gm_per_opp",
        "revenue_per_opp",
        "win_rate",
        F.try_divide(F.col("price_per_seat"), F.col("_cp")).alias("price_index"),
        F.try_divide(F.col("quantity"), F.col("_cq")).alias("quantity_index"),
    )


def design_vs_observed(deals: DataFrame, tier_rules: DataFrame) -> DataFrame:
    """Designed price and quantity change of the test beside the observed stratified changes."""
    def d(c: str) -> Column:
        return F.col(c).cast("double")

    expected_pc = (1 + d("test_list_uplift_pct")) * (1 - d("test_discount_pct")) / (1 - d("control_discount_pct")) - 1
    design = tier_rules.select(
        "contract_tier",
        "tier_rank",
        d("elasticity_coefficient").alias("design_elasticity"),
        expected_pc.alias("expected_price_change"),
    ).withColumn("expected_quantity_change", F.col("design_elasticity") * F.col("expected_price_change"))
    observed = elasticity_intervals(deals, tier_rules).select(
        "contract_tier",
        F.col("price_change").alias("observed_price_change"),
        F.col("quantity_change").alias("observed_quantity_change"),
        F.col("elasticity").alias("observed_elasticity"),
    )
    return (
        design.join(observed, "contract_tier", "left")
        .orderBy("tier_rank")
        .select(
            "contract_tier",
            "design_elasticity",
            "expected_price_change",
            "expected_quantity_change",
            "observed_price_change",
            "observed_quantity_change",
            "observed_elasticity",
        )
    )


def mix_bias_check(deals: DataFrame, tiers: DataFrame) -> DataFrame:
    """Stratified against pooled elasticity per tier; flags a sign flip caused by deal mix."""
    rows = experiment_rows(deals)
    pooled = pooled_rates(rows, ["contract_tier"]).where((F.col("control_opps") > 0) & (F.col("test_opps") > 0))
    p_c = F.try_divide(F.col("control_acv").cast("double"), F.col("control_seats").cast("double"))
    p_t = F.try_divide(F.col("test_acv").cast("double"), F.col("test_seats").cast("double"))
    pc = F.try_divide(p_t, p_c) - 1
    qc = F.try_divide(F.col("test_mean_seats"), F.col("control_mean_seats")) - 1
    unstrat = pooled.select("contract_tier", F.try_divide(qc, F.when(pc != 0, pc)).alias("unstratified_elasticity"))
    strat = elasticity_intervals(deals, tiers).select("contract_tier", F.col("elasticity").alias("stratified_elasticity"))
    s, u = F.col("stratified_elasticity"), F.col("unstratified_elasticity")
    flip = F.coalesce(s.isNotNull() & u.isNotNull() & (s != 0) & (u != 0) & (F.signum(s) != F.signum(u)), F.lit(False))
    return unstrat.join(strat, "contract_tier", "left").select(
        "contract_tier", "stratified_elasticity", "unstratified_elasticity", flip.alias("sign_flip")
    )


def price_rollout_impact(deals: DataFrame, as_of: DataFrame, tiers: DataFrame) -> DataFrame:
    """Live value and margin per tier if the tested prices applied everywhere, or only where the test says to adopt.

    ``as_of`` is one row with ``as_of_date``. A tier without a test result keeps its live values.
    """
    estimates = materialized_estimates(deals)
    verdicts = margin_rows(estimates).where("_portfolio = 0").select("contract_tier", "recommendation")
    tested = with_changes(estimates).select("contract_tier", "price_change", "quantity_change").join(verdicts, "contract_tier")
    live = deals.crossJoin(F.broadcast(as_of)).where(live_at(F.col("as_of_date"))).groupBy("contract_tier").agg(
        F.sum("realized_price").alias("_acv"), F.sum("unit_cost").alias("_cost")
    )
    rows = tiers.select("contract_tier").join(live, "contract_tier", "left").join(tested, "contract_tier", "left").fillna(0, ["_acv", "_cost"])
    acv, cost = F.col("_acv").cast("double"), F.col("_cost").cast("double")
    seats = 1 + F.col("quantity_change")
    new_acv = acv * (1 + F.col("price_change")) * seats
    rows = rows.withColumns({"_new_acv": F.coalesce(new_acv, acv), "_new_margin": F.coalesce(new_acv - cost * seats, acv - cost)})
    adopt = F.coalesce(F.col("recommendation").startswith("ADOPT"), F.lit(False))
    total = F.grouping("contract_tier") == 1
    return rows.rollup("contract_tier").agg(
        total.alias("_total"),
        F.sum("_acv").cast("decimal(24,2)").alias("live_acv"),
        F.sum(F.col("_acv") - F.col("_cost")).cast("decimal(24,2)").alias("live_margin"),
        F.max("price_change").alias("price_change"),
        F.max("quantity_change").alias("quantity_change"),
        F.max("recommendation").alias("recommendation"),
        F.sum("_new_acv").alias("blanket_acv"),
        F.sum("_new_margin").alias("blanket_margin"),
        F.sum(F.when(adopt, F.col("_new_acv")).otherwise(acv)).alias("selective_acv"),
        F.sum(F.when(adopt, F.col("_new_margin")).otherwise(acv - cost)).alias("selective_margin"),
    ).withColumns(
        {
            "contract_tier": F.when(F.col("_total"), F.lit("PORTFOLIO")).otherwise(F.col("contract_tier")),
            "price_change": F.when(~F.col("_total"), F.col("price_change")),
            "quantity_change": F.when(~F.col("_total"), F.col("quantity_change")),
            "recommendation": F.when(F.col("_total"), F.lit("see per-tier rows")).otherwise(F.col("recommendation")),
        }
    ).drop("_total")


def renewals_by_arm(deals: DataFrame, usage: DataFrame) -> DataFrame:
    """Per tier: do accounts that first bought at test prices renew less often than control accounts, with a 95% interval?

    An account is due once the contracts that ran when it first bought have ended, and renewed if another one runs on that day.
    Its contracts are reduced to distinct windows, whose number the calendar bounds, so one pass over the deals is enough.
    """
    won = "deal_stage = 'closed_won'"

    def first(arm: str) -> str:
        bought = f"{won} AND pricing_variant = '{arm}'"
        return f"min(struct(close_date, transaction_id, contract_tier)) FILTER (WHERE {bought}) AS {arm}"

    accounts = deals.groupBy("account_id").agg(
        F.expr(first("control")),
        F.expr(first("test")),
        F.expr("count_if(pricing_variant = 'control') > 0 AS _in_control"),
        F.expr("count_if(pricing_variant = 'test') > 0 AS _in_test"),
        F.expr(f"collect_set(struct(contract_start_date AS s, contract_end_date AS e)) FILTER (WHERE {won} AND contract_start_date < contract_end_date) AS _terms"),
    )
    bought = accounts.where("_in_control <> _in_test").withColumn("_first", F.coalesce("control", "test")).where("_first IS NOT NULL")
    due = bought.withColumn("_due", F.expr("array_max(transform(filter(_terms, t -> t.s <= _first.close_date AND t.e > _first.close_date), t -> t.e))"))
    rows = due.crossJoin(F.broadcast(usage.agg(F.max("recorded_date").alias("_day")))).selectExpr(
        "_first.contract_tier AS contract_tier", "_in_test", "coalesce(_due <= _day, false) AS _is_due", "exists(_terms, t -> t.s <= _due AND t.e > _due) AS _renewed"
    )
    counts = rows.groupBy("contract_tier").agg(
        *[F.expr(f"count_if({arm}) AS {name}_accounts") for name, arm in (("control", "NOT _in_test"), ("test", "_in_test"))],
        *[F.expr(f"count_if({arm} AND _is_due) AS {name}_due") for name, arm in (("control", "NOT _in_test"), ("test", "_in_test"))],
        *[F.expr(f"count_if({arm} AND _is_due AND _renewed) AS _{name}") for name, arm in (("control", "NOT _in_test"), ("test", "_in_test"))],
    )
    rates = counts.selectExpr("*", "try_divide(_control, control_due) AS control_renewal_rate", "try_divide(_test, test_due) AS test_renewal_rate")
    half = "196 * sqrt(control_renewal_rate * (1 - control_renewal_rate) / control_due + test_renewal_rate * (1 - test_renewal_rate) / test_due)"
    gaps = rates.selectExpr("*", "100 * (test_renewal_rate - control_renewal_rate) AS gap_pp", f"CASE WHEN control_due > 0 AND test_due > 0 THEN {half} END AS _half")
    names = [f"{arm}_{c}" for c in ("accounts", "due", "renewal_rate") for arm in ("control", "test")]
    return gaps.selectExpr("contract_tier", *names, "gap_pp", "gap_pp - _half AS ci_lo", "gap_pp + _half AS ci_hi")
