"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Allowed values of the enumerated ledger and master columns.
TIERS = ("Starter", "Growth", "Enterprise")
DEAL_TYPES = ("new_business", "expansion", "renewal", "upgrade")
DEAL_STAGES = ("closed_won", "closed_lost", "open")
VARIANTS = ("control", "test", "not_in_test")
STATUSES = ("active", "churned")

WON = "closed_won"
LOST = "closed_lost"
OPEN = "open"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_won(stage: str | Column = "deal_stage") -> Column:
    return col(stage) == F.lit(WON)


def live_at(d: Column, stage: str = "deal_stage", start: str = "contract_start_date", end: str = "contract_end_date") -> Column:
    """A won contract is live on day ``d`` when start <= d < end (the end date is exclusive).

    Rows missing either contract date are never live.
    """
    on_day = F.expr(f"{stage} = '{WON}' AND {start} IS NOT NULL AND {end} IS NOT NULL")
    return on_day & (F.col(start) <= d) & (F.col(end) > d)


def deal_mrr(realized: str | Column = "realized_price") -> Column:
    """Monthly recurring revenue of one deal: annual value / 12, rounded half up to cents."""
    return F.round(col(realized) / F.lit(12), 2).cast("decimal(14,2)")


def month_start(d: str | Column) -> Column:
    return F.trunc(col(d), "month")


def month_number(d: str | Column) -> Column:
    """Months since year 0, so that month differences are plain integer subtraction."""
    return F.year(col(d)) * 12 + F.month(col(d)) - 1


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when the divisor is zero or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def money(c: Column, scale: int = 2, precision: int = 24) -> Column:
    return c.cast(f"decimal({precision},{scale})")


def rounded(c: Column, places: int) -> Column:
    """Round half away from zero."""
    return F.round(c, places)


def violations(rules: Iterable[tuple[str, Column]]) -> Column:
    """Sorted names of the rules whose predicate is FALSE; a NULL predicate passes."""
    names = [F.when(~pred, F.lit(name)) for name, pred in rules]
    return F.array_sort(F.array_compact(F.array(*names)))


def explode_violations(df: DataFrame, key: list[str], rules: list[tuple[str, Column]]) -> DataFrame:
    """One row per (key, broken rule)."""
    return df.select(*key, F.explode(violations(rules)).alias("rule"))


def distinct_accounts(accounts: DataFrame) -> DataFrame:
    """The customer master with repeated copies of an account collapsed to one row."""
    return accounts.dropDuplicates(["account_id"])


def spread_join(facts: DataFrame, lookup: DataFrame, keys: list[str], row_id: str = "transaction_id", hot_rows: int = 1_000_000) -> DataFrame:
    """Left join of facts to a lookup table, with the few hot keys dealt over several tasks.

    One account can hold a large share of all facts; joined on its id alone they would meet in a
    single task. Keys are counted first. Each gets a part per ``hot_rows`` facts, and only the lookup rows of keys with several
    parts are repeated. The table of hot keys that every task gets has at most one row per ``hot_rows`` facts.
    """
    counts = facts.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / hot_rows).alias("_parts"))
    hot = F.broadcast(counts.where("_parts > 1"))
    part = F.coalesce(F.pmod(F.xxhash64(row_id), F.col("_parts")), F.lit(0).cast("bigint"))
    every_part = F.explode(F.sequence(F.lit(0).cast("bigint"), F.coalesce(F.col("_parts") - 1, F.lit(0).cast("bigint"))))
    dealt = facts.join(hot, keys, "left").withColumn("_part", part).drop("_parts")
    repeated = lookup.join(hot, keys, "left").withColumn("_part", every_part).drop("_parts")
    return dealt.join(repeated, [*keys, "_part"], "left").drop("_part")


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL (a NULL region is a real group).

    Spark plans ``<=>`` keys as an ordinary hash or sort-merge equi-join.
    """
    if not keys:
        return left.crossJoin(right) if how == "inner" else left.join(right, F.lit(True), how)
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(renamed, cond, how)
    if how in ("full", "outer", "full_outer", "right"):
        out = out.withColumns({k: F.coalesce(left[k], renamed[f"_r_{k}"]) for k in keys})
    return out.drop(*[f"_r_{k}" for k in keys])
