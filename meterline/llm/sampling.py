"""Fixed random samples and folds of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column, folds: int = 4, fold: int = 2) -> Column:
    """Whether a document is kept from training, by the checksum of its id's digits."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def bounded_sample(df: DataFrame, by: str, key: str, rows: int) -> DataFrame:
    """About `rows` rows of each value of `by`, or all if it has fewer; the same ones in every run.

    `by` is a class to learn, of few values: their counts go to every task, so that no text is shuffled.
    """
    sizes = df.groupBy(by).agg((rows / F.count(F.lit(1))).alias("__share"))
    drawn = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1_000_000)) < F.col("__share") * 1_000_000
    return df.join(F.broadcast(sizes), by).where(drawn).drop("__share")
