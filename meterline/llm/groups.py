"""Work on groups of rows that may be very large: split into blocks, and compared block by block."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def likely_members(rows: DataFrame, members: DataFrame, key: str, bits: int = 1 << 24) -> DataFrame:
    """All `rows` whose long `key` is among `members`, and a few others.

    The hashes of the members are marked in a map of `bits` bits, 2 MB by default, however many there are. An
    exact join afterwards then shuffles little else than its matches.
    """
    place = lambda: F.pmod(F.xxhash64(key), F.lit(bits))
    marked = members.select(place().alias("bit")).groupBy(F.expr("bit div 64").alias("word")).agg(F.expr("bit_or(shiftleft(1L, CAST(bit % 64 AS INT)))").alias("marks")).toArrow()
    found = np.zeros(bits // 64, np.int64)
    found[marked.column("word").to_numpy()] = marked.column("marks").to_numpy()
    found = found.view(np.uint64)

    def marked_in(places: pa.Array) -> pa.Array:
        at = places.to_numpy()
        return pa.array((found[at // 64] >> (at % 64).astype(np.uint64)) & np.uint64(1) == 1)

    return rows.where(F.arrow_udf(marked_in, "boolean")(place()))


def block_pairs(members: DataFrame, group: list[str], member: str, weight: Column, capacity: int, settled: Column | None = None) -> DataFrame:
    """Give every row the pairs of blocks in which it meets the other members of its group.

    A group is dealt into blocks of about `capacity` summed `weight`. Blocks `left` <= `right`
    together hold each pair of members once; `block` says to which of the two a row belongs.
    Rows that are `settled` have blocks of their own, which meet only those of the others.
    Groups of one member, and those with all rows settled, are left out.
    """
    settled = F.lit(False) if settled is None else settled
    blocks = [F.ceil(F.coalesce(F.sum(F.when(rows, weight)), F.lit(0)) / capacity).cast("int") for rows in (settled, ~settled)]
    sizes = (
        members.groupBy(*group)
        .agg(F.count(F.lit(1)).alias("__members"), blocks[0].alias("__settled"), blocks[1].alias("__open"))
        .where("__members > 1 AND __open > 0")
        .drop("__members")
    )
    dealt = F.xxhash64(member)
    block = F.when(settled, F.pmod(dealt, F.greatest("__settled", F.lit(1)))).otherwise(F.col("__settled") + F.pmod(dealt, F.col("__open")))
    return (
        members.join(sizes, group)
        .withColumn("block", block.cast("int"))
        .withColumn("__other", F.explode(F.sequence(F.when(settled, F.col("__settled")).otherwise(0), F.col("__settled") + F.col("__open") - 1)))
        .withColumn("left", F.least("block", "__other"))
        .withColumn("right", F.greatest("block", "__other"))
        .drop("__settled", "__open", "__other")
    )


def map_groups(df: DataFrame, keys: list[str], function: Callable[[pa.Table], pa.Table | None], schema: str) -> DataFrame:
    """Apply `function` to the rows of each key; keys are integers. Cheap for many small groups."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
            change = np.zeros(batch.num_rows, bool)
            change[0] = bool(rest) and any(c[0] != rest[-1].column(k)[-1].as_py() for c, k in zip(columns, keys, strict=True))
            for c in columns:
                change[1:] |= c[1:] != c[:-1]
            cuts = np.flatnonzero(change)
            at = 0
            for cut in cuts:
                whole = [*rest, *([batch.slice(at, cut - at)] if cut > at else [])]
                rest, at = [], cut
                if whole and (out := function(pa.Table.from_batches(whole))) is not None:
                    yield from out.to_batches()
            rest.append(batch.slice(at))
        if rest and (out := function(pa.Table.from_batches(rest))) is not None:
            yield from out.to_batches()

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def local_components(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the smallest index that each index can reach."""
    labels = np.arange(len(linked))
    rows, columns = np.nonzero(linked)
    while len(rows):
        least = labels.copy()
        np.minimum.at(least, rows, labels[columns])
        least = least[least]
        if (least == labels).all():
            break
        labels = least
    return labels
