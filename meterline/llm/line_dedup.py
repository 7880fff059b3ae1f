"""Remove passages that repeat across documents, by overlapping windows of three lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.columns import spread_join
from meterline.sources.scratch import saved


def remove_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lines: int = 3) -> DataFrame:
    """Drop every line covered by a window of `lines` consecutive lines that occurs earlier in the corpus.

    Returns all rows and columns of `docs`, `text` without those lines. Lines are compared without
    white space around them, and blank lines count for nothing. The first occurrence, by document id and
    position, stays; windows overlap, so a longer passage goes as a whole. Texts with fewer lines,
    null texts and rows without an id stay as they are, and an empty table stays empty. Rows that repeat an id and its text are one
    document and are treated alike. Other columns may have any names but `__id`, `__first` and `__last`. A long text costs as much per line as a short one.
    """
    split = docs.where(F.col(doc_id).isNotNull()).select(
        F.col(doc_id).alias("id"),
        F.expr(f"filter(transform(split(`{text}`, '\\n'), (line, at) -> struct(at, trim('\\t\\r ', line) AS line)), x -> x.line != '')").alias("full"),
    )
    window = ", ".join(f"full[i + {k - 1}].line" for k in range(lines))
    windows = saved(
        split.where(F.size("full") >= lines)
        .select(
            "id",
            F.posexplode(
                F.expr(
                    f"transform(sequence(1, size(full) - {lines - 1}), i -> struct(xxhash64({window}) AS hash,"
                    f" full[i - 1].at AS first, full[i + {lines - 2}].at AS last))"
                )
            ).alias("number", "window"),
        )
        .select("id", "number", "window.*")
    )
    repeated = (
        windows.groupBy("hash")
        .agg(F.count(F.lit(1)).alias("times"), F.min(F.struct("id", "first")).alias("kept"))
        .where("times > 1")
        .select("hash", "kept")
    )
    covered = (
        spread_join(windows, repeated, ["hash"], "id")
        .where(F.struct("id", "first") != F.col("kept"))
        .groupBy("id")
        .agg(F.array_sort(F.collect_set(F.struct("number", "first", "last"))).alias("covered"))
    )
    # Windows with consecutive numbers make one passage; what stands between two passages stays.
    first = F.filter("covered", lambda x, i: (i == 0) | (F.get("covered", i - 1)["number"] < x["number"] - 1))
    last = F.filter("covered", lambda x, i: F.coalesce(F.get("covered", i + 1)["number"] > x["number"] + 1, F.lit(True)))
    passages = covered.select(F.col("id").alias("__id"), F.transform(first, lambda x: x["first"]).alias("__first"), F.transform(last, lambda x: x["last"]).alias("__last"))
    joined = docs.join(passages, F.col(doc_id) == F.col("__id"), "left")
    rest = F.expr(
        f"transform(array(split(`{text}`, '\\n')), lines -> array_join(flatten(transform(sequence(0, size(__first)), i -> slice(lines,"
        " coalesce(get(__last, i - 1) + 2, 1),"
        " greatest(0, coalesce(get(__first, i), size(lines)) - coalesce(get(__last, i - 1) + 1, 0))))), '\\n'))[0]"
    )
    return joined.withColumn(text, F.when(F.col("__id").isNull(), F.col(text)).otherwise(rest)).select(*[F.col(f"`{c}`") for c in docs.columns])
