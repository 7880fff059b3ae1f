"""Mix sources of documents to target weights by entropy balancing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.operators.ordering import positions
from meterline.sources.scratch import saved

#: Places in the random order for extra copies, and steps that a range of them is read in.
PLACES, STEPS = 1 << 52, 4096

#: A document of more than this share of what extra copies have to fill comes before the others, which can then fill the gap.
LONG = 1 / 64


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def beside(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Left join on keys that may be null."""
    renamed = right.withColumnsRenamed({k: f"__{k}" for k in keys})
    return left.join(renamed, F.expr(" AND ".join(f"`{k}` <=> `__{k}`" for k in keys)), "left").drop(*[f"__{k}" for k in keys])


def share_out(sources: DataFrame, weight: str, size: str, most: float) -> DataFrame:
    """Add `target`: all sizes shared by weight, none above `most` times its own size.

    What is cut off is shared again among the rest, until no target is above its limit.
    """
    capped, level = F.lit(False), None
    while True:
        rest = F.when(~capped, F.col(weight))
        total, over, weights, n = sources.agg(
            F.sum(size), F.coalesce(F.sum(F.when(capped, F.col(size))), F.lit(0)), F.sum(rest), F.coalesce(F.sum(capped.cast("int")), F.lit(0))
        ).first()
        level = ((total or 0) - most * over) / weights if weights else level or 0.0
        now = F.col(weight) * level > most * F.col(size)
        if not weights or sources.where(now).count() <= n:
            return sources.withColumn("target", F.least(F.col(weight) * level, most * F.col(size)).cast("double"))
        capped = now


def balanced_rates(cells: DataFrame, most: float, tolerance: float = 1e-9, passes: int = 50) -> DataFrame:
    """Add `tilt`, so that rates min(most, prior * exp(tilt)) take each source's `target` tokens.

    These rates are the closest to the priors, in relative entropy, that meet the constraints. The
    tilts are the constraints' dual variables. They maximise a concave function, here by Newton's
    method from tilts of 0: each pass sums every source's gradient and curvature over its cells in one aggregation.
    `cells` has `source`, `prior`, `size` and `target`, one row per source and prior. Targets that can't be met by `passes`
    steps are an error.
    """
    start = cells.groupBy("source").agg(F.first("target").alias("target"), F.sum(F.col("prior") * F.col("size")).alias("base"))
    zero, none = F.when((F.col("base") > 0) & (F.col("target") > 0), F.lit(0.0)), F.lit(None).cast("double")
    tilts = start.select("source", zero.alias("tilt"), none.alias("low"), none.alias("high"))
    for _ in range(passes):
        rate = F.col("prior") * F.exp("tilt")
        taken = F.col("size") * F.least(rate, F.lit(most))
        state = saved(
            beside(cells, tilts, "source")
            .select("source", "target", "tilt", "low", "high", taken.alias("taken"), F.when(rate < most, taken).otherwise(0.0).alias("curve"))
            .groupBy("source")
            .agg(*[F.first(c).alias(c) for c in ("target", "tilt", "low", "high")], F.sum("taken").alias("taken"), F.sum("curve").alias("curve"))
        )
        off = F.col("target") - F.col("taken")
        far = (F.abs(off) > tolerance * F.col("target")) & ((F.col("curve") > 0) | (off < 0))
        if state.where(far).isEmpty():
            break
        # a step may not leave the bracket of the tilts tried so far; where the limit on rates makes it do so, the bracket is halved
        state = state.withColumns({"low": F.when(off > 0, F.col("tilt")).otherwise(F.col("low")), "high": F.when(off < 0, F.col("tilt")).otherwise(F.col("high"))})
        step = F.when(F.col("curve") > 0, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), off / F.col("curve")))).otherwise(-1.0)
        new = F.col("tilt") + step
        inside = F.coalesce(new > F.col("low"), F.lit(True)) & F.coalesce(new < F.col("high"), F.lit(True))
        moved = F.when(~far, F.col("tilt")).when(inside, new).otherwise((F.col("low") + F.col("high")) / 2)
        tilts = state.select("source", moved.alias("tilt"), "low", "high")
    else:
        raise RuntimeError(f"the rates don't meet their targets after {passes} steps")
    tilts = tilts.select("source", "tilt")
    return beside(cells, tilts, "source")


def sized(docs: DataFrame, text: str, source: str, prior: Column | None) -> DataFrame:
    """The documents with their words, their source as text and their prior rate."""
    weight = F.lit(1.0) if prior is None else F.coalesce(prior.cast("double"), F.lit(1.0))
    return docs.withColumns({"__size": word_count(F.col(text)), "__source": F.col(source).cast("string"), "__prior": weight})


def plan_mix(rows: DataFrame, doc_id: str, weights: tuple[float, ...], most: int) -> DataFrame:
    """What each source and prior gets: `rate` and, to fill the target, the `ranges` and the `closest` document of one more copy."""
    rows = rows.select(F.col(doc_id).alias("doc_id"), F.col("__source").alias("source"), F.col("__size").alias("size"), F.col("__prior").alias("prior"))
    cells = rows.groupBy("source", "prior").agg(F.sum("size").alias("size"))
    sources = cells.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = positions(sources, [F.col("source").asc_nulls_last()], row_number="turn")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.col("turn") - 1, F.lit(len(weights))) + 1).cast("int"))
    targets = saved(share_out(saved(turn.withColumn("weight", weight)), "weight", "source_size", most).select("source", "source_size", "target"))
    rates = balanced_rates(beside(cells, targets, "source"), most).withColumn("rate", F.coalesce(F.least(F.lit(float(most)), F.col("prior") * F.exp("tilt")), F.lit(0.0)))
    rates = saved(rates.select("source", "prior", "source_size", "target", "rate", F.col("size").alias("cell")))
    missing = saved(rates.groupBy("source").agg((F.first("target") - F.sum(F.col("cell") * _whole(F.col("rate")))).alias("missing")))
    rates = saved(beside(rates.drop("cell"), missing.select("source", (F.col("missing") * LONG).alias("long")), "source"))

    rated = beside(rows, rates, "source", "prior").withColumn("step", _step(F.col("doc_id"), F.col("size"), F.col("rate"), F.col("long")))
    more = saved(rated.where("step IS NOT NULL").select("doc_id", "source", "size", "step"))
    ends = fill(more, missing)
    off = F.abs(F.col("size") - F.col("short"))
    left = beside(more, ends, "source").where(~_within(F.col("ranges"), F.col("step"), F.col("size")) & (off < F.col("short")))
    closest = left.groupBy("source").agg(F.min(F.struct(off, F.col("doc_id"))).alias("closest"))
    return saved(beside(beside(rates, ends.drop("short"), "source"), closest, "source").withColumn("closest", F.col("closest.doc_id")))


def fill(more: DataFrame, missing: DataFrame) -> DataFrame:
    """The `ranges` of places whose documents fill what is `missing` of each source, and how much is `short` then.

    Documents larger than what is still missing are left out. Where a step holds more than that, the next pass reads it
    in finer steps, down to single places; then it goes on behind. At the end no document left out would fit.
    """
    start = {"after": F.lit(-1).cast("long"), "upto": F.lit(PLACES - 1), "short": F.col("missing").cast("double")}
    nothing = F.expr("CAST(array() AS array<struct<after: bigint, upto: bigint, most: double>>)")
    state = saved(missing.select("source", *[c.alias(name) for name, c in start.items()], nothing.alias("ranges")))
    width = F.ceil((F.col("upto") - F.col("after")) / STEPS)
    while not state.where(F.col("after") < PLACES - 1).isEmpty():
        fitting = beside(more, state.drop("ranges"), "source").where("step > after AND step <= upto AND size <= short")
        steps = fitting.groupBy("source", F.expr(f"(step - after - 1) DIV ceil((upto - after) / {STEPS})").alias("part")).agg(F.sum("size").alias("size"), F.first("short").alias("most"))
        summed = steps.withColumn("sum", F.sum("size").over(Window.partitionBy("source").orderBy("part")))
        taken = F.max(F.when(F.col("sum") <= F.col("most"), F.col("sum")))
        read = summed.groupBy("source").agg(taken.alias("taken"), F.min(F.when(F.col("sum") > F.col("most"), F.col("part"))).alias("over"))
        end = F.coalesce(F.col("after") + F.col("over") * width, F.col("upto"))
        added = F.array(F.struct(F.col("after"), end.alias("upto"), F.col("short").alias("most")))
        behind = F.least(end + width, F.col("upto"))
        single = F.col("over").isNotNull() & (width == 1)
        state = saved(
            beside(state, read, "source").select(
                "source",
                F.when(single, behind).otherwise(end).alias("after"),
                F.when(F.col("over").isNull() | single, F.lit(PLACES - 1)).otherwise(behind).alias("upto"),
                (F.col("short") - F.coalesce("taken", F.lit(0))).alias("short"),
                F.when(F.col("taken") > 0, F.concat("ranges", added)).otherwise(F.col("ranges")).alias("ranges"),
            )
        )
    return state.select("source", "ranges", "short")


def _within(ranges: Column, step: Column, size: Column) -> Column:
    return F.coalesce(F.exists(ranges, lambda r: (step > r["after"]) & (step <= r["upto"]) & (size <= r["most"])), F.lit(False))


def _whole(rate: Column) -> Column:
    return F.floor(rate + 1e-9).cast("int")


def _step(doc_id: Column, size: Column, rate: Column, long: Column) -> Column:
    """Where a document stands in the fixed random order for one more copy, `long` ones first; null if it can't have one."""
    place = F.pmod(F.xxhash64(doc_id, size), F.lit(PLACES // 2)) + F.when(size > long, 0).otherwise(PLACES // 2)
    return F.when((rate - _whole(rate) > 1e-9) & (size > 0), place)


def take(rows: DataFrame, plan: DataFrame, doc_id: str) -> DataFrame:
    """Add `source_size`, `target` and `copies` to every row."""
    plan = plan.withColumnsRenamed({"source": "__source", "prior": "__prior"} | {c: f"__{c}" for c in ("source_size", "target", "rate", "long", "ranges", "closest")})
    joined = beside(rows, plan, "__source", "__prior")
    step = _step(F.col(doc_id), F.col("__size"), F.col("__rate"), F.col("__long"))
    more = _within(F.col("__ranges"), step, F.col("__size")) | (F.col(doc_id) == F.col("__closest"))
    copies = F.when(F.col("__size") > 0, _whole(F.col("__rate")) + F.coalesce((more & step.isNotNull()).cast("int"), F.lit(0))).otherwise(0)
    return joined.withColumn("__copies", copies)


def mix_sources(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[float, ...] = (1, 2, 3),
    most: int = 3,
    prior: Column | None = None,
) -> DataFrame:
    """How often the mix takes each document: `doc_id`, `size`, `source_size`, `target`, `copies`, `taken`.

    Sources in code point order, null last, take the given weights in turn. All words are shared out
    by weight; no source gets more than `most` times what it has. Entropy balancing turns the targets into
    a rate per document, tilted from `prior` (1 unless given). A document gets the whole part of its rate
    as copies. The rest of its source's target is filled with one more copy of documents in
    a fixed random order, long ones first and those left out that are larger than what is missing, at last of the one whose size comes closest to it. So reruns
    agree and no document is taken more than `most` times.

    Null and blank texts have size 0 and are taken 0 times. Rows that repeat an id count each. An empty table gives an empty mix; other columns are ignored.
    """
    rows = saved(sized(docs, text, source, prior).select(F.col(doc_id).alias("doc_id"), "__size", "__source", "__prior"))
    taken = take(rows, plan_mix(rows, "doc_id", weights, most), "doc_id")
    return taken.select(
        "doc_id",
        F.col("__size").alias("size"),
        F.col("__source_size").alias("source_size"),
        F.col("__target").alias("target"),
        F.col("__copies").alias("copies"),
        (F.col("__size") * F.col("__copies")).alias("taken"),
    )


def mixed_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", weights: tuple[float, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """The mix itself: every row of `docs` as often as `mix_sources` takes it."""
    rows = sized(docs, text, source, None)
    plan = plan_mix(saved(rows.select(doc_id, "__size", "__source", "__prior")), doc_id, weights, most)
    return take(rows, plan, doc_id).withColumn("__copy", F.explode(F.expr("array_repeat(0, __copies)"))).select(*docs.columns)
