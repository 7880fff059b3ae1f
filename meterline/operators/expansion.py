"""Expansion readiness: which accounts have outgrown their contract.

Usage readings are scored against today's live contract and the account's
current tier: score = 0.45 seats/contracted + 0.30 API/pool + 0.25 storage/pool.
Threshold tests are exact: with S, A, G the contracted seats and the two pools,
``score >= t`` is evaluated as ``0.45 s A G + 0.30 a S G + 0.25 g S A >= t S A G``
in decimals, so a score of exactly 0.85 qualifies whatever the floating-point
rounding of the ratios.

Everything before the worklist ranking is keyed by account. The ranking itself
(percent ranks, quartile bands, running opportunity) needs a global order and
goes through :mod:`meterline.operators.ordering`, which never funnels an
unbounded set into one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meterline.functions.columns import OPEN, distinct_accounts, live_at, money, month_number, spread_join
from meterline.operators import ordering
from meterline.operators.revenue import latest_usage_date
from meterline.sources.rulebook import Rules
from meterline.sources.tables import USAGE_COLUMNS

UPGRADE_AT = Decimal("1.05")
INDEX_WEIGHTS = (0.50, 0.25, 0.25)
BANDS = ("P1 - contact this week", "P2 - this quarter", "P3 - monitor", "P4 - watchlist")


def current_usage(usage: DataFrame) -> DataFrame:
    """The valid reading per (account, month end): latest received, ties to the highest metric_id."""
    row = ", ".join(USAGE_COLUMNS)
    latest = usage.groupBy("account_id", "recorded_date").agg(
        F.expr(f"max_by(struct({row}), struct(received_at, metric_id)) AS r")
    )
    return latest.selectExpr(*[f"r.{c} AS {c}" for c in USAGE_COLUMNS])


def live_contracts_at(deals: DataFrame, as_of: DataFrame) -> DataFrame:
    """Per account over the deals live on ``as_of.as_of_date``: ACV, seats, mean discount, next renewal."""
    live = deals.crossJoin(F.broadcast(as_of)).where(live_at(F.col("as_of_date")))
    return live.groupBy("account_id").agg(
        *[
            F.expr(e)
            for e in (
                "first(as_of_date) AS as_of_date",
                "CAST(sum(realized_price) AS DECIMAL(24,2)) AS current_acv",
                "sum(CAST(contracted_seats AS BIGINT)) AS contracted_seats",
                "avg(CASE WHEN list_price <> 0 THEN CAST(list_price - realized_price AS DOUBLE) / CAST(list_price AS DOUBLE) END)"
                " AS avg_discount",
                "min(contract_end_date) AS next_renewal_date",
            )
        ]
    )


def live_contracts(deals: DataFrame, usage: DataFrame) -> DataFrame:
    return live_contracts_at(deals, latest_usage_date(usage))


def _card(tiers: DataFrame) -> DataFrame:
    return F.broadcast(
        tiers.select(
            F.col("contract_tier").alias("current_tier"),
            "tier_rank",
            "included_seats",
            "included_api_calls",
            "included_storage_gb",
            "capacity_threshold_pct",
            "annual_list_price_per_seat",
        )
    )


def _dec(c: Column, precision: int, scale: int = 0) -> Column:
    return c.cast(f"decimal({precision},{scale})")


def exact_at_least(num: Column, den: Column, t: Column) -> Column:
    """num/den >= t compared exactly; NULL when anything is NULL or den is not positive."""
    return F.when(den > 0, num >= t * den)


def score_context(usage: DataFrame, accounts: DataFrame, deals: DataFrame, tiers: DataFrame) -> DataFrame:
    """Per active account with a live contract: today's contracted seats and its current tier's pools.

    One row per account, keyed by ``account_id``; usage readings join it to be scored.
    """
    live = live_contracts(deals, usage).where(F.col("contracted_seats") > 0).select("account_id", "contracted_seats")
    acc = distinct_accounts(accounts).where(F.col("account_status") == "active").select("account_id", "current_tier")
    return acc.join(_card(tiers), "current_tier").join(live, "account_id")


def score_readings(readings: DataFrame, context: DataFrame, rules: Rules) -> DataFrame:
    """Utilisation score of each reading, with ``_num``/``_den``, the exact numerator and denominator."""
    rows = readings.join(context, "account_id")
    s, a, g = F.col("active_seats"), F.col("api_calls_count"), F.col("storage_gb")
    S, A, G = F.col("contracted_seats"), F.col("included_api_calls"), F.col("included_storage_gb")
    w1, w2, w3 = (F.lit(x) for x in (rules.seat_weight, rules.api_weight, rules.storage_weight))
    sd, ad, gd = _dec(s, 10), _dec(a, 20), _dec(g, 12, 2)
    Sd, Ad, Gd = _dec(S, 20), _dec(A, 20), _dec(G, 12, 2)
    num = w1 * sd * Ad * Gd + w2 * ad * Sd * Gd + w3 * gd * Sd * Ad
    den = Sd * Ad * Gd
    seat_util = F.try_divide(s.cast("double"), S.cast("double"))
    api_util = F.try_divide(a.cast("double"), A.cast("double"))
    storage_util = F.try_divide(g.cast("double"), G.cast("double"))
    score = w1.cast("double") * seat_util + w2.cast("double") * api_util + w3.cast("double") * storage_util
    passthrough = [c for c in readings.columns if c not in ("account_id", "recorded_date", "active_seats")]
    return rows.select(
        "account_id",
        "recorded_date",
        F.col("current_tier").alias("contract_tier"),
        "active_seats",
        "contracted_seats",
        seat_util.alias("seat_util"),
        api_util.alias("api_util"),
        storage_util.alias("storage_util"),
        score.alias("score"),
        num.alias("_num"),
        den.alias("_den"),
        exact_at_least(num, den, F.col("capacity_threshold_pct")).alias("_over"),
        "tier_rank",
        "included_seats",
        "annual_list_price_per_seat",
        *[F.col(c).alias(f"_in_{c}") for c in passthrough if c in ("metric_id", "received_at")],
    )


def scored(usage: DataFrame, accounts: DataFrame, deals: DataFrame, tiers: DataFrame, rules: Rules) -> DataFrame:
    """Current readings of active accounts with a live contract, scored against today's contract and tier."""
    return score_readings(current_usage(usage), score_context(usage, accounts, deals, tiers), rules)


SCORE_COLUMNS = [
    "account_id",
    "recorded_date",
    "contract_tier",
    "active_seats",
    "contracted_seats",
    "seat_util",
    "api_util",
    "storage_util",
    "score",
]


def trend(scored_df: DataFrame) -> DataFrame:
    """Recency rank, score one and three rows back, and snapshots observed, per account in date order.

    One ascending sort per account serves every column; the recency rank is derived
    from the row count instead of a second, descending sort.
    """
    w = Window.partitionBy("account_id").orderBy("recorded_date")
    whole = Window.partitionBy("account_id")
    return scored_df.withColumns(
        {
            "_rn": F.row_number().over(w),
            "months_observed": F.count(F.lit(1)).over(whole),
            "score_prev": F.lag("score", 1).over(w),
            "score_3_back": F.lag("score", 3).over(w),
            "_prev_over": F.lag("_over", 1).over(w),
        }
    ).withColumn("recency_rank", (F.col("months_observed") - F.col("_rn") + 1).cast("int"))


def usage_trend(scored_df: DataFrame) -> DataFrame:
    return trend(scored_df).select(
        "account_id", "recorded_date", "score", "recency_rank", "score_prev", "score_3_back", "months_observed"
    )


def candidates(scored_df: DataFrame, tiers: DataFrame, min_months: int = 4) -> DataFrame:
    t = trend(scored_df)
    latest = t.where(
        (F.col("recency_rank") == 1)
        & (F.col("months_observed") >= min_months)
        & F.coalesce(F.col("_over"), F.lit(False))
        & F.coalesce(F.col("_prev_over"), F.lit(False))
    )
    seat, api, storage = F.col("seat_util"), F.col("api_util"), F.col("storage_util")
    binding = (
        F.when((seat >= api) & (seat >= storage), F.lit("seats"))
        .when(api >= storage, F.lit("api_calls"))
        .otherwise(F.lit("storage"))
    )
    top = F.greatest(seat, api, storage)
    over_seats = F.greatest(F.col("active_seats").cast("bigint") - F.col("contracted_seats"), F.lit(0)).cast("bigint")
    nxt = F.broadcast(tiers.select((F.col("tier_rank") - 1).alias("tier_rank"), F.col("contract_tier").alias("_next_tier")))
    out = latest.join(nxt, "tier_rank", "left").withColumns(
        {"binding_constraint": binding, "seats_over": over_seats, "_top": top}
    )
    action = (
        F.when(
            (F.col("active_seats") > F.col("included_seats")) & F.col("_next_tier").isNotNull(),
            F.concat(F.lit("UPGRADE to "), F.col("_next_tier")),
        )
        .when(F.col("seats_over") > 0, F.lit("SEAT EXPANSION"))
        .when(F.col("_top") >= 1, F.concat(F.lit("CAPACITY OVERAGE - "), F.col("binding_constraint")))
        .otherwise(F.lit("PROACTIVE - approaching capacity"))
    )
    return out.select(
        "account_id",
        F.col("recorded_date").alias("as_of_date"),
        "contract_tier",
        "score",
        (F.col("score") - F.col("score_3_back")).alias("momentum"),
        "binding_constraint",
        "active_seats",
        "contracted_seats",
        "seats_over",
        money(F.col("seats_over") * F.col("annual_list_price_per_seat")).alias("overage_value"),
        action.alias("action"),
    )


def worklist(
    cands: DataFrame,
    live: DataFrame,
    accounts: DataFrame,
    weights: tuple[float, float, float] = INDEX_WEIGHTS,
) -> DataFrame:
    """Rank candidates: readiness index, quartile band, rank in region, running opportunity."""
    acc = distinct_accounts(accounts).select("account_id", "company_name", "region")
    base = cands.join(live.select("account_id", "current_acv", "avg_discount", "next_renewal_date"), "account_id", "left").join(
        acc, "account_id", "left"
    )
    measured = {"_pr_score": F.col("score"), "_pr_momentum": F.coalesce(F.col("momentum"), F.lit(0.0)), "_pr_acv": F.col("current_acv")}
    ranked = ordering.percent_ranks(base, "account_id", measured)
    w_s, w_m, w_a = weights
    index = F.round(
        F.lit(100.0) * (w_s * F.col("_pr_score") + w_m * F.col("_pr_momentum") + w_a * F.col("_pr_acv")), 1
    )
    ranked = ranked.withColumn("expansion_readiness_index", index)
    total_order = [
        F.col("expansion_readiness_index").desc(),
        F.col("current_acv").desc_nulls_last(),
        F.col("account_id").asc(),
    ]
    ranked = ordering.positions(
        ranked,
        total_order,
        row_number="_pos",
        total="_n",
        running_sum=(F.col("overage_value"), "_cum"),
    )
    ranked = ordering.ranks_from_counts(ranked, ["region"], "expansion_readiness_index", "rank_in_region")
    band_no = ordering.ntile_from_position(F.col("_pos"), F.col("_n"), len(BANDS))
    band = F.element_at(F.array(*[F.lit(b) for b in BANDS]), band_no)
    return ranked.select(
        "account_id",
        "company_name",
        "region",
        "contract_tier",
        "as_of_date",
        "expansion_readiness_index",
        band.alias("priority_band"),
        "rank_in_region",
        "binding_constraint",
        F.round(F.col("score") * 100, 1).alias("utilisation_pct"),
        F.round(F.col("momentum") * 100, 1).alias("momentum_qoq_pp"),
        "active_seats",
        "contracted_seats",
        F.col("seats_over").alias("seats_over_contracted"),
        F.round("current_acv", 0).cast("decimal(24,0)").alias("current_acv"),
        F.col("overage_value").alias("expansion_acv_opportunity"),
        F.round(F.col("avg_discount") * 100, 1).alias("avg_discount_pct"),
        "next_renewal_date",
        F.col("action").alias("recommended_action"),
        F.round("_cum", 0).cast("decimal(24,0)").alias("cumulative_acv_opportunity"),
        F.col("_pos"),
    ).orderBy("_pos").drop("_pos")


def recent_readings(usage: DataFrame, months: int) -> DataFrame:
    """Readings of the latest usage month and the ``months`` - 1 before it."""
    first = latest_usage_date(usage).select(F.add_months(F.trunc("as_of_date", "month"), 1 - months).alias("_first"))
    return usage.join(F.broadcast(first), F.col("recorded_date") >= F.col("_first"), "left_semi")


def sustained_breach(scored_df: DataFrame, usage: DataFrame, months: int = 2) -> DataFrame:
    """Accounts over the threshold in each of the last ``months`` calendar months, and their share."""
    as_of = latest_usage_date(usage)
    rows = scored_df.crossJoin(F.broadcast(as_of)).withColumn(
        "_back", month_number("as_of_date") - month_number("recorded_date")
    )
    per = rows.where((F.col("_back") >= 0) & (F.col("_back") < months)).groupBy("account_id").agg(
        F.count_distinct(F.when(F.coalesce(F.col("_over"), F.lit(False)), F.col("_back"))).alias("_months_over"),
        F.max((F.col("_back") == 0).cast("int")).alias("_in_base"),
    )
    agg = per.agg(
        F.count_if(F.col("_months_over") == months).alias("breaching_accounts"),
        F.count_if(F.col("_in_base") == 1).alias("base_accounts"),
    )
    return as_of.crossJoin(agg).select(
        "as_of_date",
        F.col("breaching_accounts").cast("bigint").alias("breaching_accounts"),
        F.col("base_accounts").cast("bigint").alias("base_accounts"),
        F.try_divide(F.col("breaching_accounts").cast("double"), F.col("base_accounts").cast("double")).alias("share"),
    )


def band_concentration(worklist_df: DataFrame) -> DataFrame:
    per = worklist_df.groupBy("priority_band").agg(
        F.count(F.lit(1)).alias("accounts"), money(F.sum("expansion_acv_opportunity")).alias("opportunity")
    )
    totals = worklist_df.agg(F.count(F.lit(1)).alias("_all"), F.sum("expansion_acv_opportunity").alias("_value"))
    return per.crossJoin(totals).select(
        "priority_band",
        F.col("accounts").cast("bigint").alias("accounts"),
        "opportunity",
        (F.col("accounts").cast("double") / F.col("_all").cast("double")).alias("account_share"),
        F.try_divide(F.col("opportunity").cast("double"), F.when(F.col("_value") != 0, F.col("_value")).cast("double")).alias(
            "opportunity_share"
        ),
    ).orderBy("priority_band")


# Point-in-time capacity ---------------------------------------------------------------------------


def seat_position(usage: DataFrame, accounts: DataFrame, deals: DataFrame, tiers: DataFrame) -> DataFrame:
    """Per account with a reading at the latest usage date or a live deal: seats used, seats live, overage."""
    as_of = latest_usage_date(usage)
    used = (
        current_usage(usage.join(F.broadcast(as_of), F.col("recorded_date") == F.col("as_of_date"), "left_semi"))
        .select("account_id", F.col("active_seats").cast("bigint").alias("used_seats"))
    )
    live = deals.crossJoin(F.broadcast(as_of)).where(live_at(F.col("as_of_date"))).groupBy("account_id").agg(
        F.sum(F.col("contracted_seats").cast("bigint")).alias("live_seats")
    )
    per = used.join(live, "account_id", "full").withColumns(
        {"used_seats": F.coalesce("used_seats", F.lit(0)), "live_seats": F.coalesce("live_seats", F.lit(0))}
    )
    card = F.broadcast(tiers.select(F.col("contract_tier").alias("current_tier"), F.col("annual_list_price_per_seat").alias("_price")))
    out = per.join(distinct_accounts(accounts), "account_id", "left").join(card, "current_tier", "left")
    overage = F.greatest(F.col("used_seats") - F.col("live_seats"), F.lit(0)).cast("bigint")
    return out.crossJoin(F.broadcast(as_of)).withColumn("overage_seats", overage).withColumn(
        "overage_value", money(F.col("overage_seats") * F.col("_price"))
    )


def overage_targets(position: DataFrame) -> DataFrame:
    return (
        position.where(F.col("overage_value") > 0)
        .select("account_id", "region", "current_tier", "used_seats", "live_seats", "overage_seats", "overage_value")
        .orderBy(F.col("overage_value").desc(), "account_id")
    )


def capacity_measures(position: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Seat capacity per group of accounts; every ratio is recomputed from the group's sums."""
    by = ["current_tier"] if by is None else by
    agg = position.groupBy(*by).agg(
        F.first("as_of_date").alias("as_of_date"),
        F.sum("used_seats").cast("bigint").alias("active_seats"),
        F.sum("live_seats").cast("bigint").alias("contracted_seats"),
        money(F.coalesce(F.sum(F.when(F.col("overage_value") > 0, F.col("overage_value"))), F.lit(0))).alias(
            "expansion_opportunity"
        ),
        F.count_if((F.col("live_seats") > 0) & (F.col("used_seats") > F.col("live_seats"))).alias("accounts_over_capacity"),
    )
    return agg.select(
        *by,
        "as_of_date",
        "active_seats",
        "contracted_seats",
        F.try_divide(F.col("active_seats").cast("double"), F.when(F.col("contracted_seats") != 0, F.col("contracted_seats")).cast("double")).alias(
            "seat_utilisation"
        ),
        F.greatest(F.col("active_seats") - F.col("contracted_seats"), F.lit(0)).cast("bigint").alias("seats_over_contract"),
        "expansion_opportunity",
        F.col("accounts_over_capacity").cast("bigint").alias("accounts_over_capacity"),
    )


# Sweep --------------------------------------------------------------------------------------------

PROPOSAL_COLUMNS = [
    "account_id",
    "deal_type",
    "deal_stage",
    "contract_tier",
    "contracted_seats",
    "list_price",
    "close_date",
    "priority_band",
    "recommended_action",
]


def usage_sweep(worklist_df: DataFrame) -> DataFrame:
    """Proposed expansion deals for worklist accounts with priced seat overage."""
    return worklist_df.where(F.col("expansion_acv_opportunity") > 0).select(
        "account_id",
        F.lit("expansion").alias("deal_type"),
        F.lit(OPEN).alias("deal_stage"),
        "contract_tier",
        F.col("seats_over_contracted").alias("contracted_seats"),
        F.col("expansion_acv_opportunity").alias("list_price"),
        F.col("as_of_date").alias("close_date"),
        "priority_band",
        "recommended_action",
    )


def suppress_open_duplicates(proposals: DataFrame, deals: DataFrame) -> DataFrame:
    """Drop proposals for accounts that already have an open ledger deal, in one anti-join."""
    open_accounts = deals.where(F.col("deal_stage") == F.lit(OPEN)).select("account_id").distinct()
    return proposals.join(open_accounts, "account_id", "left_anti")


# Renewal ------------------------------------------------------------------------------------------


def renewal_contracts(deals: DataFrame, usage: DataFrame, scored_df: DataFrame, tiers: DataFrame) -> DataFrame:
    """Live contracts on the rate card with u, the account's score in the month before the end month."""
    as_of = latest_usage_date(usage)
    card = F.broadcast(tiers.select("contract_tier", "tier_rank", "annual_churn_rate"))
    contracts = (
        deals.crossJoin(F.broadcast(as_of))
        .where(live_at(F.col("as_of_date")))
        .join(card, "contract_tier")
        .withColumn("_target", F.date_sub(F.trunc("contract_end_date", "month"), 1))
    )
    score = F.struct("recorded_date", "score", "_num", "_den")
    history = scored_df.groupBy("account_id").agg(F.collect_list(score).alias("_history"), F.max_by(score, "recorded_date").alias("_latest"))
    joined = spread_join(contracts, history, ["account_id"])  # an account has one score a month
    at_target = F.get(F.filter("_history", lambda x: x["recorded_date"] == F.col("_target")), F.lit(0))
    own = F.when(F.col("_target") > F.col("as_of_date"), F.col("_latest")).otherwise(at_target)
    return joined.withColumn("_own", own).select(
        *contracts.columns, F.col("_own.score").alias("utilisation"), F.col("_own._num").alias("_u_num"), F.col("_own._den").alias("_u_den")
    )


def renewal_risk(contracts: DataFrame) -> DataFrame:
    u = F.col("utilisation")
    hazard = F.col("annual_churn_rate").cast("double") * F.least(F.greatest(F.lit(1.85) - F.lit(1.15) * u, F.lit(0.30)), F.lit(2.6))
    # least and greatest skip NULL, so a contract without a score is kept apart
    hazard = F.when(u.isNotNull(), hazard)
    risk = F.lit(1.0) - F.pow(F.lit(1.0) - F.least(F.lit(0.95), F.col("hazard")), F.col("contract_term_months").cast("double") / 12)
    return contracts.withColumn("hazard", hazard).select(
        "transaction_id",
        "account_id",
        "contract_end_date",
        "utilisation",
        "hazard",
        F.when(F.col("hazard").isNotNull(), risk).alias("renewal_risk"),
    )


def upgrade_at_renewal(contracts: DataFrame, tiers: DataFrame) -> DataFrame:
    nxt = F.broadcast(tiers.select((F.col("tier_rank") - 1).alias("tier_rank"), F.col("contract_tier").alias("next_tier")))
    flagged = contracts.where(exact_at_least(F.col("_u_num"), F.col("_u_den"), F.lit(UPGRADE_AT)))
    return flagged.join(nxt, "tier_rank").select("transaction_id", "account_id", "contract_tier", "utilisation", "next_tier")


def renewal_calendar(deals: DataFrame, usage: DataFrame, risks: DataFrame) -> DataFrame:
    """Live contracts by the month they end: value up for renewal, and the part of the scored value at risk."""
    live = deals.crossJoin(F.broadcast(latest_usage_date(usage))).where(live_at(F.col("as_of_date")))
    rows = live.select("transaction_id", "account_id", "contract_end_date", "realized_price").join(
        risks.select("transaction_id", F.col("renewal_risk").alias("_risk")), "transaction_id", "left"
    )
    scored_price = F.when(F.col("_risk").isNotNull(), F.col("realized_price"))
    months = rows.groupBy(F.date_format("contract_end_date", "yyyy-MM").alias("renewal_month")).agg(
        F.count(F.lit(1)).alias("contracts"),
        F.count_distinct("account_id").alias("accounts"),
        money(F.sum("realized_price")).alias("renewing_acv"),
        money(F.coalesce(F.sum(scored_price), F.lit(0))).alias("scored_acv"),
        F.coalesce(F.sum(F.col("realized_price").cast("double") * F.col("_risk")), F.lit(0.0)).alias("acv_at_risk"),
        F.count_if(F.col("_risk").isNull()).alias("unscored_contracts"),
    )
    share = F.try_divide(F.col("acv_at_risk"), F.col("scored_acv").cast("double"))
    return months.select(
        "renewal_month", "contracts", "accounts", "renewing_acv", "scored_acv", "acv_at_risk", share.alias("risk_share"), "unscored_contracts"
    )
