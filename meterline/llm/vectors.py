"""Near-duplicate vectors by a pivot-permutation index."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.components import connected_components
from meterline.llm.groups import block_pairs, local_components, map_groups
from meterline.sources.scratch import saved

#: Rows from which the reference points are chosen.
PIVOT_SAMPLE = 4096


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Unit vectors in double precision; shorter ones are filled up with zeros, unusable ones are all zero."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.nan_to_num(np.asarray(column.value_lengths().to_numpy(zero_copy_only=False), float)).astype(int)
    out = np.zeros((len(lengths), width))
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)  # nulls become NaN
    rows = np.repeat(np.arange(len(lengths)), lengths)
    out[rows, np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    out[~np.isfinite(out).all(axis=1)] = 0
    largest = np.abs(out).max(axis=1, initial=0)[:, None]
    out = np.divide(out, largest, out=np.zeros_like(out), where=largest > 0)  # squares can't overflow then
    norms = np.linalg.norm(out, axis=1)[:, None]
    return np.divide(out, norms, out=out, where=norms > 0)


def choose_pivots(vectors: DataFrame, vec_id: str, embedding: str, width: int, count: int, apart: float = 0.7) -> np.ndarray:
    """Up to `count` reference points with cosines below `apart`, from a fixed sample of PIVOT_SAMPLE rows.

    Without that distance a large group of near copies would take many pivots, and its members'
    nearest pivots would differ by chance.
    """
    sample = vectors.orderBy(F.xxhash64(F.lit("pivot"), vec_id), vec_id).select(embedding).limit(PIVOT_SAMPLE).toArrow()
    chosen = np.zeros((0, width))
    for vector in _matrix(sample.column(0), width) if sample.num_rows else []:
        if len(chosen) < count and vector.any() and (chosen @ vector < apart).all():
            chosen = np.vstack([chosen, vector])
    return chosen


def near_duplicate_vectors(
    vectors: DataFrame,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    min_cosine: float = 0.95,
    pivots: int = 256,
    nearest: int = 5,
) -> DataFrame:
    """Link vectors whose cosine is at least `min_cosine`: `vec_id`, `n_links`, `component_id`, `kept`.

    Each vector is described by its `nearest` reference points. It stands in the inverted list of
    every pair of them, so that a list holds exactly the vectors that share two pivots. Vectors of a
    list are compared in double precision, large lists block by block. A pair counts only in the
    first list that it shares. Pairs just at 0.95 share two of five among 256 pivots in about 98 of
    100 cases, closer pairs nearly always; links below `min_cosine` never occur.

    Null, zero and non-finite vectors link with nothing. Shorter vectors are read as ending in zeros.
    Rows with a null id are left out; rows that repeat an id count as one vector each.
    """
    rows = vectors.where(F.col(vec_id).isNotNull()).select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).alias("embedding"))
    width = rows.agg(F.max(F.size("embedding"))).first()[0] or 0
    points = choose_pivots(rows, "vec_id", "embedding", max(width, 1), pivots)
    nearest = min(nearest, len(points))
    pairs = list(combinations(range(nearest), 2)) or [(0, 0)]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit = _matrix(batch.column("embedding"), max(width, 1))
            usable = np.flatnonzero(unit.any(axis=1)) if len(points) else np.zeros(0, int)
            near = np.sort(np.argsort(-(unit[usable] @ points.T), axis=1, kind="stable")[:, :nearest], axis=1).astype(np.int64)
            lists = np.stack([near[:, a] * len(points) + near[:, b] for a, b in pairs], axis=1) if len(usable) else np.zeros((0, 1), np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(usable)), batch.column("embedding").take(pa.array(usable)), pa.array(list(lists), pa.list_(pa.int64()))],
                names=["vec_id", "embedding", "lists"],
            )

    element = rows.schema["embedding"].dataType.simpleString()
    index = saved(rows.mapInArrow(describe, f"vec_id long, embedding {element}, lists array<long>"))
    postings = index.select("vec_id", "embedding", "lists", F.explode("lists").alias("pivots"))
    blocks = block_pairs(postings, ["pivots"], "vec_id", F.lit(1), 1024)

    def compare(group: pa.Table) -> pa.Table | None:
        same = group.column("left")[0] == group.column("right")[0]
        here = group.column("pivots")[0].as_py()
        ids, unit = group.column("vec_id").to_numpy(), _matrix(group.column("embedding"), width)
        lists = np.stack(group.column("lists").to_numpy())
        block = group.column("block").to_numpy() == group.column("left")[0].as_py()
        linked = unit @ unit.T >= min_cosine
        np.fill_diagonal(linked, False)
        if not same:
            linked &= block[:, None] != block[None, :]
        if not linked.any():
            return None
        labels = local_components(linked)
        a, b = np.nonzero(np.triu(linked))
        first = np.full(len(a), np.iinfo(np.int64).max)
        for k in range(lists.shape[1]):  # lists ascend, as the pivots do
            found = (lists[b] == lists[a, k][:, None]).any(axis=1)
            first = np.where(found, np.minimum(first, lists[a, k]), first)
        counted = first == here
        links = np.bincount(a[counted], minlength=len(ids)) + np.bincount(b[counted], minlength=len(ids))
        some = (links > 0) | (labels != np.arange(len(ids)))
        return pa.table({"vec_id": ids[some], "links": links[some], "with": ids[labels[some]]})

    found = saved(map_groups(blocks, ["pivots", "left", "right"], compare, "vec_id long, links long, with long"))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    components = connected_components(found.select(F.col("vec_id").alias("a"), F.col("with").alias("b")))
    return (
        rows.select("vec_id")
        .join(links, "vec_id", "left")
        .join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )
