"""Connected components of a graph whose edges are rows of a DataFrame."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.sources.scratch import saved

#: Edges that a task holds at a time.
PIECE = 1 << 19


def contracted(edges: DataFrame) -> DataFrame:
    """`edges` with every piece that a task holds replaced by links `a` > `b` of its nodes to the smallest they reach in it."""

    def stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        ends = [np.concatenate([batch.column(c).to_numpy() for batch in batches]) for c in ("a", "b")]
        nodes, at = np.unique(np.concatenate(ends), return_inverse=True)
        left, right = np.split(at, 2)
        root = np.arange(len(nodes))
        while len(left):
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while (root[root] != root).any():
                root = root[root]
            left, right = root[left], root[right]
            left, right = left[left != right], right[left != right]
        moved = root != np.arange(len(nodes))
        return pa.RecordBatch.from_arrays([pa.array(nodes[moved]), pa.array(nodes[root[moved]])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= PIECE:
                yield stars(held)
                held, rows = [], 0
        if held:
            yield stars(held)

    return edges.select("a", "b").where("a != b").mapInArrow(run, "a long, b long")


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns `node` and `component`, the smallest node that it reaches, for nodes of `edges` (`a`, `b`: long).

    Tasks first settle the pieces of the graph that they hold, without a shuffle. Then every pass hangs all smaller
    neighbours of a node onto the smallest one, and each node onto its neighbour's smallest neighbour. The passes stop when
    the edges no longer change, as all components are then stars; their number grows with the logarithm of the longest
    path. As a piece links a node with one smaller node only, a node has no more of these than there are pieces.
    Edges few enough for one piece need no passes.
    """
    edges, before = saved(contracted(saved(edges.select("a", "b")))), None
    while (now := edges.agg(F.count(F.lit(1)), F.sum(F.col("b").cast("decimal(38,0)"))).first()) != before:
        if now[0] <= PIECE:
            edges = saved(contracted(edges.coalesce(1)))
            break
        before = now
        hung = saved(edges.select("a", "b", F.min("b").over(Window.partitionBy("a")).alias("least")))
        next_ones = hung.groupBy(F.col("a").alias("least")).agg(F.min("least").alias("next"))
        hung = hung.select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), "least")
        edges = saved(contracted(hung.join(next_ones, "least", "left").select("a", F.coalesce("next", "least").alias("b"))))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
