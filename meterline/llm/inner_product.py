"""Exact search for the largest inner products in an impact-ordered index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vector components in one block of the index, and tasks that share the queries of a block. Long posting lists spread a query's fixed cost.
BLOCK_CELLS, SHARES = 1 << 22, 4

#: Binary digits by which the impacts of two levels differ, and the share of a block that is few enough to be scored exactly.
DIGITS, FEW = 2, 1 / 8

#: Scaled components are kept within this size, so that inner products fit 64 bits.
LARGEST = 1 << 25


def whole_numbers(column: pa.Array, width: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Components times `scale`, rounded down, and whether each vector is usable; shorter vectors are filled up with zeros."""
    lengths = np.nan_to_num(np.asarray(column.value_lengths().to_numpy(zero_copy_only=False), float)).astype(int)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)  # nulls become NaN
    rows = np.repeat(np.arange(len(lengths)), lengths)
    out = np.zeros((len(lengths), width))
    out[rows, np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    usable = np.isfinite(out).all(axis=1) & column.is_valid().to_numpy(zero_copy_only=False)
    return np.clip(np.floor(scale * np.where(usable[:, None], out, 0)), -LARGEST, LARGEST).astype(np.int64), usable


class ImpactIndex:
    """Vectors as one posting list per dimension, ordered by value.

    What a posting adds to a query's score is its impact. Its quantised impact is the number of binary digits, taken
    DIGITS at a time, so that the postings of one level are a segment at either end of each list.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.postings = np.argsort(self.vectors, axis=0, kind="stable").T.copy()
        self.values = np.take_along_axis(self.vectors.T, self.postings, axis=1)
        if np.abs(self.vectors).max(initial=0) < 1 << 20:  # their products are exact as doubles, too
            self.vectors = self.vectors.astype(float)

    def best(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k vectors other than `own` with the largest inner products, and these; ties go to the smaller id.

        Segments are added up from the highest level down. After each level the postings still to come bound every score from both
        sides. It ends when this proves that all but a few vectors fall short of the k best; only those few are scored exactly.
        """
        n = len(self.ids)
        sums, others = np.zeros(n, np.int64), self.ids != own
        dims = np.flatnonzero(query)
        factors = query[dims].tolist()
        low, high = dict.fromkeys(dims.tolist(), 0), dict.fromkeys(dims.tolist(), n)
        possible = others
        top = max((abs(q) * int(np.abs(self.values[d, [0, -1]]).max()) for d, q in zip(dims, factors, strict=True)), default=0)
        for level in range((top.bit_length() - 1) // DIGITS, -1, -1):
            least = 1 << DIGITS * level
            above = below = 0
            for d, q in zip(dims.tolist(), factors, strict=True):
                values, postings, a, b = self.values[d], self.postings[d], low[d], high[d]
                if a == b:
                    continue
                size = -(-least // abs(q))
                to, start = np.searchsorted(values, (1 - size, size)).tolist()  # up to -size, and from size on
                if to > a:
                    sums[postings[a:to]] += q * values[a:to]
                    low[d] = a = to
                if start < b:
                    sums[postings[start:b]] += q * values[start:b]
                    high[d] = b = start
                if a < b:
                    ends = q * int(values[a]), q * int(values[b - 1])
                    above, below = above + max(0, *ends), below + min(0, *ends)
            if others.sum() > k:
                kth = np.partition(sums[others], -k)[-k] + below
                possible = others & (sums + above >= kth)
            if possible.sum() <= max(8 * k, n * FEW):
                break
        found = np.flatnonzero(possible)
        scores = (self.vectors[found] @ query.astype(self.vectors.dtype)).astype(np.int64)
        first = np.lexsort((found, -scores))[:k]
        return self.ids[found[first]], scores[first]


def largest_inner_products(
    vectors: DataFrame, queries: Column, vec_id: str = "vec_id", embedding: str = "embedding", k: int = 5, scale: int = 256
) -> DataFrame:
    """For each row where `queries` holds, the `k` other rows of the largest inner product: `query_id`, `rank` (from 1), `vec_id`, `score`.

    Components are multiplied by `scale` and rounded down, so that scores are exact whole numbers; equal ones rank by ascending id.
    Vectors are dealt by their id into blocks of BLOCK_CELLS components. Each block is indexed by SHARES tasks, past which the queries stream,
    so neither side must fit a task; a query's best rows of all blocks then compete.

    Vectors that are null or hold null or non-finite components take no part, as queries or as results. Shorter ones count as filled up with
    zeros, so empty and zero vectors score 0. Components beyond 2^25 after scaling count as 2^25. An empty table gives no rows; other columns are ignored.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).alias("embedding"), F.coalesce(queries, F.lit(False)).alias("asks"))
    rows = rows.where("vec_id IS NOT NULL AND embedding IS NOT NULL")
    n, width = rows.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("embedding")), F.lit(0))).first()
    blocks = max(1, -(-n * max(width, 1) // BLOCK_CELLS))
    share = F.pmod(F.xxhash64(F.lit("share"), "vec_id"), F.lit(SHARES))
    stored = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("part"), F.explode(F.expr(f"sequence(0L, {SHARES - 1}L)")).alias("share"), F.lit(False).alias("asks"), "vec_id", "embedding")
    asking = rows.where("asks").select(F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")).alias("part"), share.alias("share"), "asks", "vec_id", "embedding")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, kept, index = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("block", "asks")])
            cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            for at, to in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
                if to == at:
                    continue
                if keys[0, at] != block:
                    block, kept, index = keys[0, at], [], None
                ids = batch.column("vec_id").slice(at, to - at).to_numpy()
                numbers, usable = whole_numbers(batch.column("embedding").slice(at, to - at), width, scale)
                ids, numbers = ids[usable], numbers[usable]
                if not keys[1, at]:
                    kept.append((ids, numbers))
                    continue
                if index is None and kept:
                    index, kept = ImpactIndex(*map(np.concatenate, zip(*kept, strict=True))), []
                if index is None or not len(index.ids) or not len(ids):
                    continue
                found = [index.best(own, query, k) for own, query in zip(ids.tolist(), numbers, strict=True)]
                own = np.repeat(ids, [len(best) for best, _ in found])
                columns = [own, *(np.concatenate(x) for x in zip(*found, strict=True))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])

    keyed = stored.union(asking).select((F.col("part") * SHARES + F.col("share")).alias("block"), "asks", "vec_id", "embedding")
    dealt = keyed.repartition(blocks * SHARES, "block").sortWithinPartitions("block", "asks")
    found = dealt.mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
