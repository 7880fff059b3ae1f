"""Similarity join on word shingles by prefixes under several token orders."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.components import connected_components
from meterline.llm.groups import block_pairs, likely_members, local_components, map_groups
from meterline.llm.text import LOWER, WHITE_SPACE, Hasher, chunks, distinct, mixed, shingles, spans
from meterline.sources.scratch import saved

#: Tokens in a document's prefix under each order, and orders under which candidates must agree at once.
PREFIX, TOGETHER = 2, 3

#: Highest probability that a pair just at the threshold is no candidate.
MISS = 1e-6

#: Summed weight of the sets, each of FIXED and its number of shingles, that are compared at a time.
CAPACITY, FIXED = 2_000_000, 2000

_NONE = np.uint64((1 << 64) - 1)


def filter_sets(similarity: float) -> int:
    """How many sets of TOGETHER orders keep the chance to miss a pair of that similarity under MISS."""
    share = similarity * sum((1 - similarity) ** a for a in range(PREFIX))  # least when one text holds all of the other
    return max(1, math.ceil(math.log(MISS) / math.log(1 - share**TOGETHER))) if share < 1 else 1


def _sets(batch: pa.RecordBatch, width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Each chunk's rows with their numbers of different shingles, and those shingles by row."""
    for part, data, offsets in chunks(batch, "text"):
        data = LOWER[data]
        starts, ends, rows = spans(data, offsets, WHITE_SPACE)
        of, values = distinct(*shingles(Hasher(data)(starts, ends), rows, part.num_rows, width))
        yield part, np.bincount(of, minlength=part.num_rows), values


def meetings(candidates: DataFrame) -> DataFrame:
    """Links `a`, `b` that hold together all values of `set` that share a `key`.

    Rows are read as a stream in ranges of key and set, so that many tasks share a key of very many sets.
    Each set is linked with the key's smallest one in its range. Only a range's first and last key can go on
    in other ranges; their smallest sets are linked afterwards.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = first = None
        ends = []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys, sets = batch.column("key").to_numpy(), batch.column("set").to_numpy()
            new = np.concatenate([[key is None or keys[0] != key], keys[1:] != keys[:-1]])
            start = np.maximum.accumulate(np.where(new, np.arange(len(keys)), -1))
            least = np.where(start < 0, first, sets[start]) if first is not None else sets[start]
            if not ends:
                ends.append((keys[0], sets[0]))
            key, first = keys[-1], least[-1]
            met = np.unique(np.stack([sets, least])[:, sets != least], axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(met[0]), pa.array(met[1]), pa.nulls(met.shape[1], pa.int64())], names=["a", "b", "key"])
        if ends:
            ends.append((key, first))
            yield pa.RecordBatch.from_arrays([pa.array([s for _, s in ends]), pa.nulls(2, pa.int64()), pa.array([k for k, _ in ends])], names=["a", "b", "key"])

    found = saved(candidates.repartitionByRange("key", "set").sortWithinPartitions("key", "set").mapInArrow(run, "a long, b long, key long"))
    ends = found.where("key IS NOT NULL").select("key", "a")
    across = ends.join(ends.groupBy("key").agg(F.min("a").alias("b")), "key")
    return found.where("key IS NULL").select("a", "b").union(across.select("a", "b"))


def closer_families(spelt: DataFrame, similarity: float) -> DataFrame:
    """`spelt` with families over CAPACITY split by a stricter filter, and without the sets that then stand alone.

    In many texts some unlike ones become candidates by a common passage, and chains of these join ever more families
    into one, whose pairs grow with the square of the input. So the members of large families must agree in their first
    shingle under many more orders at once, which only sets close to the threshold do; a pair at the threshold is again
    missed with a probability under MISS.
    """
    large = saved(spelt.groupBy("family").agg(F.sum(FIXED + F.col("n")).alias("weight")).where(F.col("weight") > CAPACITY).select("family"))
    if similarity >= 1 or large.isEmpty():
        return spelt
    together = max(1, round(math.log(1 / 3) / math.log(similarity)))
    sets = math.ceil(math.log(MISS) / math.log(1 - similarity**together))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            lists = batch.column("shingles")
            values, sizes = lists.flatten().to_numpy().view(np.uint64), np.asarray(lists.value_lengths())
            first = np.cumsum(sizes) - sizes
            for at in range(sets):
                key = np.full(batch.num_rows, at, np.uint64)
                for order in range(at * together, (at + 1) * together):
                    key = mixed(key * np.uint64(31) + np.minimum.reduceat(mixed(values, -1 - order), first))
                yield pa.RecordBatch.from_arrays([batch.column("set"), pa.array(key.view(np.int64))], names=["set", "key"])

    members = spelt.join(F.broadcast(large), "family", "left_semi")
    stars = meetings(members.select("set", "shingles").mapInArrow(describe, "set long, key long"))
    families = connected_components(stars).select(F.col("node").alias("set"), F.col("component").alias("family"))
    split = saved(members.drop("family").join(families, "set").select(*spelt.columns))
    return spelt.join(F.broadcast(large), "family", "left_anti").select(*spelt.columns).union(split)


def similar_documents(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    width: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Link documents whose sets of `width`-word shingles have a Jaccard similarity of `percent` or more.

    Returns `doc_id`, `n_shingles` and `component_id`, the smallest id that can be reached by links.

    A token order is a seeded hash order of all shingles. Under each order a document's prefix is its
    first two shingles, and similar documents most likely share one of them. Candidates must share
    prefix tokens under three orders at once, which passages common to unlike documents seldom
    do; several such sets of orders find what one misses. Candidates that hang together are a family;
    a large one is split by a stricter filter. Its members are compared exactly, first with one of them. Those that it links are settled among themselves; the
    others are compared with all, in blocks of bounded size.

    Words are separated by ASCII white space, A to Z are lower-cased. A text of fewer words is one
    shingle; a null or blank text has none and links with nothing. Equal sets are handled once,
    however many documents have them. Rows with a null id are left out.
    """
    sets = filter_sets(percent / 100)
    rows = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, counts, values in _sets(batch, width):
                some = counts > 0
                first = (np.cumsum(counts) - counts)[some]
                total = np.zeros(part.num_rows, np.uint64)
                keys = np.zeros((part.num_rows, sets * PREFIX**TOGETHER), np.uint64)
                if len(first):
                    total[some] = np.add.reduceat(mixed(values), first)
                    for at in range(sets):
                        prefixes = []
                        for order in range(at * TOGETHER + 1, (at + 1) * TOGETHER + 1):
                            ranks, prefix = mixed(values, order), []
                            for _ in range(PREFIX):
                                prefix.append(np.minimum.reduceat(ranks, first))
                                ranks[ranks == np.repeat(prefix[-1], counts[some])] = _NONE
                            prefixes.append(prefix)
                        for k, chosen in enumerate(product(range(PREFIX), repeat=TOGETHER)):
                            key, there = np.full(len(first), at, np.uint64), np.ones(len(first), bool)
                            for prefix, which in zip(prefixes, chosen, strict=True):
                                key = mixed(key * np.uint64(31) + prefix[which])
                                there &= prefix[which] != _NONE
                            keys[some, at * PREFIX**TOGETHER + k] = np.where(there, key, 0)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array(counts.astype(np.int64)),
                        pa.array(mixed(total + counts.astype(np.uint64)).view(np.int64)),
                        pa.FixedSizeListArray.from_arrays(pa.array(keys.view(np.int64).ravel()), keys.shape[1]).cast(pa.list_(pa.int64())),
                    ],
                    names=["doc_id", "n_shingles", "set", "keys"],
                )

    described = saved(rows.mapInArrow(describe, "doc_id long, n_shingles long, set long, keys array<long>"))
    filled = described.where("n_shingles > 0")

    different = filled.groupBy("set").agg(F.min("doc_id").alias("doc_id"), F.first("keys").alias("keys"))
    different = saved(different)
    stars = meetings(different.select("set", F.explode("keys").alias("key")).where("key != 0"))
    families = connected_components(stars).select(F.col("node").alias("set"), F.col("component").alias("family"))

    chosen = saved(different.select("set", "doc_id").join(families, "set"))
    likely = saved(likely_members(rows, chosen, "doc_id"))  # a stage with two Python steps would start two workers a core, which stay
    texts = likely.join(chosen, "doc_id").select("doc_id", "set", "family", "text")

    def spell_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, counts, values in _sets(batch, width):
                ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("set"), part.column("family"), pa.array(counts.astype(np.int64)), pa.ListArray.from_arrays(pa.array(ends), pa.array(values.view(np.int64)))],
                    names=["set", "family", "n", "shingles"],
                )

    spelt = saved(texts.mapInArrow(spell_out, "set long, family long, n long, shingles array<long>"))
    spelt = closer_families(spelt, percent / 100)
    heads = spelt.where("set = family").select("family", F.col("n").alias("head_n"), F.col("shingles").alias("head"))
    common = F.size(F.array_intersect("shingles", "head")).cast("long")
    compared = saved(spelt.join(heads, "family").select("set", "family", (100 * common >= percent * (F.col("n") + F.col("head_n") - common)).alias("settled")))
    unsettled = compared.where("NOT settled").select("family").distinct()
    left_over = spelt.join(compared.join(unsettled, "family", "left_semi").select("set", "settled"), "set")
    blocks = block_pairs(left_over, ["family"], "set", FIXED + F.col("n"), CAPACITY, F.col("settled"))

    def compare(group: pa.Table) -> pa.Table | None:
        group = group.combine_chunks()
        sizes, ids = group.column("n").to_numpy(), group.column("set").to_numpy()
        values = group.column("shingles").combine_chunks().flatten().to_numpy()
        of = np.repeat(np.arange(len(ids)), sizes)
        order = np.argsort(values, kind="stable")
        values, of = values[order], of[order]
        number = np.cumsum(np.concatenate([[0], values[1:] != values[:-1]])) if len(values) else np.zeros(0, int)
        shared = np.bincount(number)[number] > 1
        number, of = number[shared], of[shared]
        number = np.unique(number, return_inverse=True)[1]
        common = np.zeros((len(ids), len(ids)), np.float32)
        step = min(max(64, 8_000_000 // len(ids)), int(number.max(initial=0)) + 1)
        for start in range(0, int(number.max(initial=-1)) + 1, step):
            here = slice(*np.searchsorted(number, [start, start + step]))
            has = np.zeros((len(ids), step), np.float32)
            has[of[here], number[here] - start] = 1
            common += has @ has.T
        linked = 100 * common.astype(np.int64) >= percent * (sizes[:, None] + sizes[None, :] - common.astype(np.int64))
        np.fill_diagonal(linked, False)
        labels = local_components(linked)
        moved = labels != np.arange(len(ids))
        return pa.table({"a": ids[moved], "b": ids[labels[moved]]}) if moved.any() else None

    links = map_groups(blocks, ["family", "left", "right"], compare, "a long, b long")
    near_head = compared.where("settled AND set != family").select(F.col("set").alias("a"), F.col("family").alias("b"))
    classes = connected_components(links.union(near_head)).select(F.col("node").alias("set"), F.col("component").alias("class"))
    smallest = different.select("set", "doc_id").join(classes, "set", "left").select("set", F.coalesce("class", "set").alias("class"), "doc_id")
    least = smallest.groupBy("class").agg(F.min("doc_id").alias("component_id"))
    return (
        described.select("doc_id", "n_shingles", "set")
        .join(smallest.join(least, "class").select("set", "component_id"), "set", "left")
        .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
    )
