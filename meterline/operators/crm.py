"""CRM change feed: normalise snapshots, guard margins, log exceptions and upsert the ledger.

Upsert semantics. Every candidate version of a deal carries a key
(closed, source, modified_at, change_id), where closed means closed_won or
closed_lost and source is 0 for the ledger snapshot, 1 for a CRM change. The
winner is the candidate with the greatest key, so:

* a closed version beats any open one (a stale open replay never reopens a deal);
* otherwise a CRM change beats the ledger row, and a later change an earlier one.

Taking the maximum is associative, commutative and idempotent. Merging a
previous result with new changes therefore equals merging everything at once,
in any order or batching, and replaying a change is harmless. The streaming
sync relies on exactly this.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meterline.functions.columns import LOST, WON, deal_mrr, money, ratio, violations
from meterline.operators.ledger import insert_missing
from meterline.operators.quality import deal_rules, null_columns
from meterline.sources.rulebook import Rules
from meterline.sources.tables import DEAL_COLUMNS

LEDGER_COLUMNS = [c for c in DEAL_COLUMNS if c != "transaction_id"]
REQUIRED_CHANGE = [c for c in LEDGER_COLUMNS if c not in ("contract_start_date", "contract_end_date")]
NORMALISED_COLUMNS = [
    "change_id",
    "deal_id",
    "account_id",
    "deal_stage",
    "deal_type",
    "contract_tier",
    "pricing_variant",
    "contracted_seats",
    "list_price",
    "realized_price",
    "unit_cost",
    "win_probability",
    "contract_term_months",
    "contract_start_date",
    "contract_end_date",
    "close_date",
    "modified_at",
]
UPSERT_COLUMNS = [
    "deal_id",
    "transaction_id",
    "account_id",
    "contract_tier",
    "deal_type",
    "deal_stage",
    "pricing_variant",
    "contracted_seats",
    "list_price",
    "realized_price",
    "unit_cost",
    "win_probability",
    "contract_term_months",
    "contract_start_date",
    "contract_end_date",
    "close_date",
    "last_change_id",
    "mrr",
]


def stage_label(c: Column) -> Column:
    """CRM stage label as looked up: outer white space trimmed, inner runs collapsed, lower case."""
    return F.lower(F.regexp_replace(F.regexp_replace(c, r"^\s+|\s+$", ""), r"\s+", " "))


def normalise(changes: DataFrame, stage_map: DataFrame) -> DataFrame:
    """One row per distinct change: ledger stage, settled probability, window only on won, violations."""
    mapping = stage_map.select(F.col("crm_stage").alias("_label"), F.col("deal_stage").alias("_mapped"))
    base = changes.dropDuplicates(["change_id"]).withColumn("_label", stage_label(F.col("crm_stage")))
    mapped = base.join(mapping, "_label", "left")
    stage = F.col("_mapped")
    won = stage == F.lit(WON)
    settled = (
        F.when(won, F.lit(1))
        .when(stage == F.lit(LOST), F.lit(0))
        .otherwise(F.col("win_probability"))
        .cast("decimal(5,4)")
    )
    out = mapped.withColumns(
        {
            "deal_stage": stage,
            "win_probability": settled,
            "contract_start_date": F.when(won, F.col("contract_start_date")),
            "contract_end_date": F.when(won, F.col("contract_end_date")),
        }
    ).select(*NORMALISED_COLUMNS)
    extra = F.array_compact(
        F.array(
            F.when(F.col("deal_stage").isNull(), F.lit("unknown_stage")),
            F.when(F.size(null_columns(REQUIRED_CHANGE)) > 0, F.lit("required_null")),
        )
    )
    v = F.array_sort(F.array_distinct(F.concat(violations(deal_rules()), extra)))
    return out.withColumn("violations", v).withColumn("accepted", F.size("violations") == 0).select(
        *NORMALISED_COLUMNS, "accepted", "violations"
    )


def changed_deals(changes: DataFrame, since: Column) -> DataFrame:
    """Deals modified after ``since``, each with its latest change and its number of distinct changes."""
    recent = changes.where(F.col("modified_at") > since)
    return recent.groupBy("deal_id").agg(
        F.max_by(F.struct("change_id", "modified_at"), F.struct("modified_at", "change_id")).alias("_latest"),
        F.count_distinct("change_id").alias("changes"),
    ).select(
        "deal_id",
        F.col("_latest.change_id").alias("latest_change_id"),
        F.col("_latest.modified_at").alias("latest_modified_at"),
        "changes",
    )


def approver(rules: Rules, list_price: Column, realized: Column) -> Column:
    """First approval band whose top is at or above the discount, compared exactly.

    discount <= top  <=>  list - realized <= top * list, for list > 0. A negative discount
    falls in the first band; anything beyond the last top goes to the last approver.
    """
    bands = rules.approval_bands
    expr = None
    for band in bands:
        cond = (list_price - realized) <= F.lit(band.max_discount) * list_price
        expr = F.when(cond, F.lit(band.approver)) if expr is None else expr.when(cond, F.lit(band.approver))
    return expr.otherwise(F.lit(bands[-1].approver))


def under_floor(rules: Rules, realized: Column, cost: Column) -> Column:
    """(realized - cost) / realized < floor, compared exactly for realized > 0."""
    return (realized - cost) < F.lit(rules.floor_margin) * realized


def margin_guard(deals: DataFrame, rules: Rules, *carried: str) -> DataFrame:
    """Discount, margin, approver and escalation of each priced deal, with the deal columns named in ``carried``."""
    priced = deals.where((F.col("list_price") > 0) & (F.col("realized_price") > 0))
    lst, real, cost = F.col("list_price"), F.col("realized_price"), F.col("unit_cost")
    return priced.select(
        "transaction_id",
        "deal_id",
        ((lst - real).cast("double") / lst.cast("double")).alias("discount"),
        ((real - cost).cast("double") / real.cast("double")).alias("gm_pct"),
        approver(rules, lst, real).alias("approver"),
        under_floor(rules, real, cost).alias("escalate"),
        *carried,
    )


def exception_log(normalised: DataFrame, rules: Rules) -> DataFrame:
    """Rejected changes and accepted changes under the margin floor, one row per (kind, change)."""
    rejected = normalised.where(~F.col("accepted")).select(
        F.lit("rejected_change").alias("kind"),
        "change_id",
        "deal_id",
        "account_id",
        "modified_at",
        F.array_join("violations", ",").alias("reason"),
    )
    real, lst, cost = F.col("realized_price"), F.col("list_price"), F.col("unit_cost")
    escalated = normalised.where(F.col("accepted") & (real > 0) & under_floor(rules, real, cost)).select(
        F.lit("margin_escalation").alias("kind"),
        "change_id",
        "deal_id",
        "account_id",
        "modified_at",
        F.concat(F.lit("approver "), approver(rules, lst, real)).alias("reason"),
    )
    return rejected.unionByName(escalated)


# Upsert -------------------------------------------------------------------------------------------

CANDIDATE_COLUMNS = [*LEDGER_COLUMNS, "_src", "_modified_at", "_change_id", "_ledger_txn"]


def ledger_candidates(deals: DataFrame) -> DataFrame:
    """Ledger rows as candidates; among rows sharing a deal reference the highest transaction_id."""
    per_deal = deals.groupBy("deal_id").agg(
        F.max_by(F.struct(*LEDGER_COLUMNS), F.col("transaction_id")).alias("_row"),
        F.max("transaction_id").alias("_ledger_txn"),
    )
    return per_deal.select(
        *[F.col(f"_row.{c}").alias(c) for c in LEDGER_COLUMNS],
        F.lit(0).alias("_src"),
        F.lit(None).cast("timestamp").alias("_modified_at"),
        F.lit(None).cast("bigint").alias("_change_id"),
        "_ledger_txn",
    )


def change_candidates(normalised: DataFrame) -> DataFrame:
    """Accepted changes as candidates; rejected ones never reach the ledger."""
    return normalised.where("accepted").select(
        *LEDGER_COLUMNS,
        F.lit(1).alias("_src"),
        F.col("modified_at").alias("_modified_at"),
        F.col("change_id").alias("_change_id"),
        F.lit(None).cast("bigint").alias("_ledger_txn"),
    )


def snapshot_candidates(snapshot: DataFrame) -> DataFrame:
    """A previous upsert result, stored with its winner's key, as candidates for the next merge."""
    return snapshot.select(
        *LEDGER_COLUMNS,
        F.when(F.col("last_change_id").isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("_src"),
        F.col("last_modified_at").alias("_modified_at"),
        F.col("last_change_id").alias("_change_id"),
        F.col("transaction_id").alias("_ledger_txn"),
    )


def merge(candidates: DataFrame) -> DataFrame:
    """The winning version of every deal, in one aggregate keyed by deal reference.

    The result keeps ``last_modified_at`` so that it can itself be merged again.
    """
    closed = F.col("deal_stage").isin(WON, LOST).cast("int")
    key = F.struct(closed.alias("c"), F.col("_src"), F.col("_modified_at"), F.col("_change_id"))
    row = F.struct(*[c for c in LEDGER_COLUMNS if c != "deal_id"], "_modified_at", "_change_id")
    won = candidates.groupBy("deal_id").agg(
        F.max_by(row, key).alias("_w"),
        F.max("_ledger_txn").alias("transaction_id"),
    )
    cols = {c: F.col(f"_w.{c}") for c in LEDGER_COLUMNS if c != "deal_id"}
    return won.select(
        "deal_id",
        "transaction_id",
        *[v.alias(k) for k, v in cols.items()],
        F.col("_w._change_id").alias("last_change_id"),
        deal_mrr(F.col("_w.realized_price")).alias("mrr"),
        F.col("_w._modified_at").alias("last_modified_at"),
    )


def upsert_deals(deals: DataFrame, normalised: DataFrame) -> DataFrame:
    return merge(ledger_candidates(deals).unionByName(change_candidates(normalised))).select(*UPSERT_COLUMNS)


def removed_deals(events: DataFrame) -> DataFrame:
    """Deals whose latest CRM event is a removal: when, why, and how many removals they had.

    The order of delivery doesn't matter, and an event delivered again counts once.
    """
    latest = F.max(F.struct("occurred_at", "event_id", "action", "reason"))
    removal = F.when(F.col("action") == F.lit("removed"), F.col("event_id"))
    per_deal = events.groupBy("deal_id").agg(latest.alias("_latest"), F.count_distinct(removal).alias("removals"))
    return per_deal.where("_latest.action = 'removed'").select(
        "deal_id", F.col("_latest.occurred_at").alias("removed_at"), F.col("_latest.reason").alias("reason"), "removals"
    )


def insert_new_deals(deals: DataFrame, normalised: DataFrame) -> DataFrame:
    """The ledger unchanged plus one row per deal reference it does not hold, from that deal's winning change."""
    known = deals.select("deal_id").distinct()
    fresh = change_candidates(normalised).join(known, "deal_id", "left_anti")
    new_rows = merge(fresh).select(F.lit(None).cast("bigint").alias("transaction_id"), *LEDGER_COLUMNS)
    return insert_missing(deals.select(*DEAL_COLUMNS), new_rows, ["deal_id"])


def approval_band_summary(deals: DataFrame, rules: Rules) -> DataFrame:
    """Per discount approver band: priced deals, won deals, booked value, discount given and escalations.

    Governance view of the margin guard: how much value each approval level signs off
    and how often a deal in that band falls under the margin floor.
    """
    guarded = margin_guard(deals, rules, "deal_stage", "list_price", "realized_price")
    won = F.col("deal_stage") == F.lit(WON)
    agg = guarded.groupBy("approver").agg(
        F.count(F.lit(1)).alias("priced_deals"),
        F.count_if(won).alias("won_deals"),
        F.coalesce(F.sum(F.when(won, F.col("realized_price"))), F.lit(0)).cast("decimal(24,2)").alias("booked_acv"),
        F.coalesce(F.sum(F.when(won, F.col("list_price") - F.col("realized_price"))), F.lit(0))
        .cast("decimal(24,2)")
        .alias("discount_given"),
        F.count_if(F.col("escalate")).alias("escalations"),
    )
    return agg.select(
        "approver",
        F.col("priced_deals").cast("bigint"),
        F.col("won_deals").cast("bigint"),
        "booked_acv",
        "discount_given",
        F.col("escalations").cast("bigint"),
        (F.col("escalations").cast("double") / F.col("priced_deals").cast("double")).alias("escalation_rate"),
    )


def net_price_waterfall(deals: DataFrame, rules: Rules, tiers: DataFrame) -> DataFrame:
    """Won value per tier and approver band, from the rate card over list prices and discounts to what was realized."""
    won = deals.where((F.col("deal_stage") == "closed_won") & (F.col("list_price") > 0) & (F.col("realized_price") > 0))
    sums = won.groupBy("contract_tier", approver(rules, F.col("list_price"), F.col("realized_price")).alias("approver")).agg(
        F.count(F.lit(1)).alias("deals"),
        F.sum(F.col("contracted_seats").cast("bigint")).alias("contracted_seats"),
        money(F.sum("list_price")).alias("list_value"),
        money(F.sum("realized_price")).alias("realized_value"),
    )
    card = tiers.select("contract_tier", F.col("annual_list_price_per_seat").alias("_price"))
    valued = sums.join(card, "contract_tier", "left").withColumn("card_value", money(F.col("contracted_seats") * F.col("_price")))
    return valued.select(
        "contract_tier",
        "approver",
        "deals",
        "contracted_seats",
        "card_value",
        money(F.col("card_value") - F.col("list_value")).alias("list_gap"),
        "list_value",
        money(F.col("list_value") - F.col("realized_value")).alias("discount_value"),
        "realized_value",
        F.try_divide(F.col("realized_value").cast("double"), F.col("card_value").cast("double")).alias("price_realisation"),
    )


def forecast_backtest(normalised: DataFrame) -> DataFrame:
    """Per past month end: the weighted forecast of the deals open then, beside what they finally brought in.

    A change holds from its time until the deal's next change, and an open one never after the deal closed,
    so each open change is counted at the month ends that it spans; changes are never paired with each other.
    """
    closed = F.col("deal_stage").isin(WON, LOST)
    deal = Window.partitionBy("deal_id")
    changes = normalised.where("accepted").withColumn("_closed", closed)
    months = changes.agg(F.trunc(F.max("modified_at"), "month").alias("_last_month"))
    replaced = F.least(  # skips NULL
        F.lead("modified_at").over(deal.orderBy("modified_at", "change_id")),
        F.min(F.when(F.col("_closed"), F.col("modified_at"))).over(deal),
    )
    final = F.max(F.struct("_closed", "modified_at", "change_id", "deal_stage", "realized_price")).over(deal)
    spans = (
        changes.withColumns({"_replaced": replaced, "_final": final})
        .where(~F.col("_closed"))
        .crossJoin(F.broadcast(months))
        .withColumn("_from", F.trunc("modified_at", "month"))
        .withColumn("_to", F.coalesce(F.add_months(F.trunc("_replaced", "month"), -1), "_last_month"))
        .where(F.col("_from") <= F.col("_to"))
        .withColumn("month_end", F.explode(F.sequence("_from", "_to", F.expr("INTERVAL 1 MONTH"))))
    )
    stage, price = F.col("_final.deal_stage"), F.col("realized_price")
    weighted = price * F.col("win_probability")

    def total(value: Column, kind: str) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast(kind)

    out = spans.groupBy(F.last_day("month_end").alias("month_end")).agg(
        F.count(F.lit(1)).alias("open_deals"),
        total(price, "decimal(24,2)").alias("open_pipeline"),
        total(weighted, "decimal(30,6)").alias("weighted_forecast"),
        F.count_if(stage == F.lit(WON)).alias("won_deals"),
        F.count_if(stage == F.lit(LOST)).alias("lost_deals"),
        F.count_if(~F.col("_final._closed")).alias("still_open_deals"),
        total(F.when(stage == F.lit(WON), F.col("_final.realized_price")), "decimal(24,2)").alias("won_acv"),
        total(F.when(F.col("_final._closed"), weighted), "decimal(30,6)").alias("settled_forecast"),
    )
    return out.withColumn("forecast_ratio", ratio(F.col("won_acv"), F.col("settled_forecast")))


def _median_days(stays: DataFrame) -> DataFrame:
    """Exact median of ``_micros`` per ``crm_stage``, in days.

    Stays are counted per hour of length first, and single lengths only within the hours that hold the middle,
    so no task collects all lengths of a stage.
    """
    hour = F.expr("_micros div 3600000000")
    by_length = Window.partitionBy("crm_stage").orderBy("_hour")
    hours = stays.groupBy("crm_stage", hour.alias("_hour")).agg(F.count(F.lit(1)).alias("_n"))
    ranked = hours.withColumns({"_upto": F.sum("_n").over(by_length), "_all": F.sum("_n").over(Window.partitionBy("crm_stage"))})
    low, high = F.expr("(_all + 1) div 2"), F.expr("(_all + 2) div 2")

    def holds_middle(upto: Column, n: Column) -> Column:
        return ((upto >= low) & (upto - n < low)) | ((upto >= high) & (upto - n < high))

    middle = ranked.where(holds_middle(F.col("_upto"), F.col("_n"))).select("crm_stage", "_hour", "_all", (F.col("_upto") - F.col("_n")).alias("_before"))
    lengths = stays.withColumn("_hour", hour).join(middle, ["crm_stage", "_hour"]).groupBy("crm_stage", "_hour", "_all", "_before", "_micros").agg(F.count(F.lit(1)).alias("_n"))
    upto = F.col("_before") + F.sum("_n").over(Window.partitionBy("crm_stage", "_hour").orderBy("_micros"))
    found = lengths.withColumn("_upto", upto).where(holds_middle(F.col("_upto"), F.col("_n")))
    return found.groupBy("crm_stage").agg(((F.min("_micros") + F.max("_micros")) / F.lit(2 * 86_400_000_000.0)).alias("median_days"))


def stage_funnel(changes: DataFrame, stage_map: DataFrame) -> DataFrame:
    """Per open CRM stage: how long deals stay, what follows, and whether the stated win probability holds.

    A deal is followed until it is first won or lost. Changes that repeat a stage prolong the stay.
    """
    mapping = stage_map.select("crm_stage", "deal_stage")
    known = changes.dropDuplicates(["change_id"]).withColumn("crm_stage", stage_label(F.col("crm_stage"))).join(mapping, "crm_stage")
    deal = Window.partitionBy("deal_id").orderBy("modified_at", "change_id")
    closed = F.col("deal_stage").isin(WON, LOST)
    closed_before = F.coalesce(F.count_if(closed).over(deal.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    path = known.withColumn("_closed_before", closed_before).where("_closed_before = 0")
    starts = path.withColumn("_last", F.lag("crm_stage").over(deal)).where("NOT crm_stage <=> _last")
    outcome = F.max(F.when(closed, F.col("deal_stage"))).over(Window.partitionBy("deal_id"))
    stays = starts.withColumns({"_next": F.lead("deal_stage").over(deal), "_end": F.lead("modified_at").over(deal), "_outcome": outcome}).where(~closed)
    stays = stays.withColumn("_micros", F.unix_micros("_end") - F.unix_micros("modified_at"))
    per_deal = stays.groupBy("crm_stage", "deal_id", "_outcome").agg(
        F.count(F.lit(1)).alias("stays"),
        F.count_if(F.col("_next") == F.lit(WON)).alias("won_next"),
        F.count_if(F.col("_next") == F.lit(LOST)).alias("lost_next"),
        F.count_if(F.col("_next").isNull()).alias("still_open"),
        F.min_by("win_probability", F.struct("modified_at", "change_id")).cast("double").alias("_stated"),
    )
    settled = F.col("_outcome").isNotNull()
    totals = per_deal.groupBy("crm_stage").agg(
        F.count(F.lit(1)).alias("deals"),
        *[F.sum(c).alias(c) for c in ("stays", "won_next", "lost_next", "still_open")],
        F.avg(F.when(settled, F.col("_stated"))).alias("stated_win_rate"),
        ratio(F.count_if(F.col("_outcome") == F.lit(WON)), F.count_if(settled)).alias("actual_win_rate"),
    )
    medians = _median_days(stays.where("_micros IS NOT NULL"))
    return totals.join(medians, "crm_stage", "left").select(
        "crm_stage", "deals", "stays", "median_days", "won_next", "lost_next", "still_open", "stated_win_rate", "actual_win_rate"
    )
