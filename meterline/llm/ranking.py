"""Ranked lexical search for many queries at once, which share the sums of their common terms."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.text import LOWER, PUNCTUATION, Hasher, chunks, mixed, spans
from meterline.sources.scratch import saved

#: Different terms of the queries that are answered in one pass over the documents.
TERMS_A_PASS = 1 << 14

#: Cells of the matrix of sums and documents that is filled at a time.
CELLS = 1 << 22


@dataclass
class SharedSums:
    """How to sum values over many sets, with sums that several sets share computed once.

    The first `leaves` nodes are the values. Every level adds new nodes, each the sum of two earlier ones, and set `s` is the
    sum of the nodes from `starts[s]` on.
    """

    leaves: int
    levels: list[tuple[np.ndarray, np.ndarray]]
    nodes: np.ndarray
    starts: np.ndarray

    @property
    def size(self) -> int:
        return self.leaves + sum(len(left) for left, _ in self.levels)

    @property
    def additions(self) -> int:
        return self.size - self.leaves + len(self.nodes) - len(self.starts)

    def __call__(self, values: np.ndarray) -> np.ndarray:
        """Sums of the rows of `values`, a row for each set."""
        sums = np.empty((self.size, values.shape[1]), values.dtype)
        sums[: self.leaves] = values
        at = self.leaves
        for left, right in self.levels:
            np.add(sums[left], sums[right], out=sums[at : at + len(left)])
            at += len(left)
        return np.add.reduceat(sums[self.nodes], self.starts, axis=0)


def share_sums(sets: np.ndarray, leaves: np.ndarray) -> SharedSums:
    """Mine the parts that sets have in common; entry i puts leaf `leaves[i]` into set `sets[i]`, sets are 0, 1, 2 and so on.

    Each set's nodes are put in one order for all: frequent ones first, those of the same sets side by side. Neighbours that
    stand together in two sets or more become one node. This repeats until no two neighbours recur.
    """
    n = n_leaves = int(leaves.max()) + 1
    nodes, levels = leaves.astype(np.int64), []
    while True:
        frequency, company = np.bincount(nodes, minlength=n), np.zeros(n, np.uint64)
        np.add.at(company, nodes, mixed(sets.astype(np.uint64)))
        order = np.lexsort((nodes, company[nodes], -frequency[nodes], sets))
        sets, nodes = sets[order], nodes[order]
        kinds, which, counts = np.unique(nodes[:-1] * n + nodes[1:], return_inverse=True, return_counts=True)
        together = sets[1:] == sets[:-1]
        counts = np.bincount(which[together], minlength=len(kinds))
        rank = np.empty(len(kinds), np.int64)  # of two pairs with a node in common, the more frequent one is joined
        rank[np.lexsort((mixed(kinds.astype(np.uint64)), counts))] = np.arange(1, len(kinds) + 1)
        ranks = np.concatenate([[0], np.where(together & (counts[which] > 1), rank[which], 0), [0]])
        joined = (ranks[1:-1] > ranks[:-2]) & (ranks[1:-1] > ranks[2:])
        again = np.bincount(which[joined], minlength=len(kinds)) > 1
        joined &= again[which]
        if not joined.any():
            return SharedSums(n_leaves, levels, nodes, np.flatnonzero(np.append(True, sets[1:] != sets[:-1])))
        levels.append((kinds[again] // n, kinds[again] % n))
        nodes[:-1][joined] = n + (np.cumsum(again) - 1)[which[joined]]
        keep = np.append(True, ~joined)
        sets, nodes, n = sets[keep], nodes[keep], n + int(again.sum())


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    data = LOWER[data]
    starts, ends, rows = spans(data, offsets, PUNCTUATION)
    return rows, Hasher(data)(starts, ends)


def _counted(rows: np.ndarray, terms: np.ndarray, n_terms: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    cells, counts = np.unique(rows * n_terms + terms, return_counts=True)
    return cells // n_terms, cells % n_terms, counts


def _query_terms(queries: DataFrame) -> DataFrame:
    """Each query's different terms, as hashes, with their counts: `query`, `term`, `times`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in chunks(batch, "text"):
                rows, found = _terms(data, offsets)
                kinds, at = np.unique(found, return_inverse=True)
                rows, terms, times = _counted(rows, at, max(len(kinds), 1))
                columns = [part.column("query").take(pa.array(rows)), pa.array(kinds[terms].view(np.int64)), pa.array(times.astype(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, names=["query", "term", "times"])

    return queries.mapInArrow(run, "query long, term long, times long")


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    query_id: str = "item_id",
    query_text: str = "text",
    k: int = 10,
) -> DataFrame:
    """The `k` documents that match each query best: `item_id`, `rank` (from 1), `doc_id`, `score`.

    Terms are runs of letters and digits, all characters beyond ASCII included, with A to Z in lower case. The score is BM25 in whole numbers: each term
    of the query, repeats included, adds its weight, `floor(1000 ln((2N + 2) / (2 df + 1)))`, times its saturated count in the document. Equal scores
    rank by ascending id; documents without a term of the query are left out.

    All queries of a pass are answered together: a document's value of each term is computed once, terms that queries have in common are
    summed once, and the queries add up these sums. Queries are few beside documents, and a pass takes as many as have about
    TERMS_A_PASS different terms. Each task keeps k documents a query.

    Null texts have no term; queries without terms, or an empty table on either side, give no rows. Of several texts under one query id
    the smallest counts. Repeated documents rank one by one. Other columns are ignored.
    """
    asked = queries.groupBy(F.col(query_id).cast("long").alias("query")).agg(F.min(query_text).alias("text"))
    wanted = saved(_query_terms(asked))
    passes = max(1, -(-wanted.count() // TERMS_A_PASS))
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    found = None
    for number in range(passes):
        block = wanted.where(F.pmod(F.xxhash64("query"), F.lit(passes)) == number).toArrow()
        if block.num_rows:
            best = _best_of_pass(rows, block, k)
            found = best if found is None else found.union(best)
    if found is None:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def _best_of_pass(docs: DataFrame, block: pa.Table, k: int) -> DataFrame:
    """Documents that may be among the `k` best of each query in `block`."""
    ids, asking = np.unique(block.column("query").combine_chunks().fill_null(-(1 << 63)).to_numpy(), return_inverse=True)
    vocabulary, terms = np.unique(block.column("term").to_numpy().view(np.uint64), return_inverse=True)
    # a term that a query repeats has another value there
    leaves, at = np.unique(np.stack([terms, block.column("times").to_numpy()]), axis=1, return_inverse=True)
    shared = share_sums(asking, at.ravel())

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in chunks(batch, "text"):
                rows, found = _terms(data, offsets)
                sizes = np.bincount(rows, minlength=part.num_rows)
                place = np.minimum(np.searchsorted(vocabulary, found), len(vocabulary) - 1)
                known = vocabulary[place] == found
                rows, terms, counts = _counted(rows[known], place[known], len(vocabulary))
                ends = pa.array(np.searchsorted(rows, np.arange(part.num_rows + 1)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in (terms, counts)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sizes), *lists], names=["doc_id", "n", "terms", "counts"])

    matches = saved(docs.mapInArrow(match, "doc_id long, n long, terms array<int>, counts array<int>"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            holding += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=len(vocabulary))
        held = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(holding[held])], names=["term", "docs"])

    n_docs, n_terms = matches.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = matches.select("terms").mapInArrow(count, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs")).toArrow()
    holding = np.zeros(len(vocabulary))
    holding[held.column("term").to_numpy()] = held.column("docs").to_numpy()
    weights = np.floor(1000 * np.log((2.0 * n_docs + 2) / (2 * holding + 1))).astype(np.int64)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros((3, 0), np.int64)  # query, document, score
        least = np.zeros(len(ids), np.int64)
        step = max(1, CELLS // shared.size)
        for whole in batches:
            for first in range(0, whole.num_rows, step):
                batch = whole.slice(first, step)
                lists = batch.column("terms")
                rows = np.repeat(np.arange(batch.num_rows), np.asarray(lists.value_lengths()))
                terms, times = lists.flatten().to_numpy(), batch.column("counts").flatten().to_numpy().astype(np.int64)
                length = 25 + 75 * batch.column("n").to_numpy() * n_docs // max(n_terms, 1)
                values = np.zeros((len(vocabulary), batch.num_rows), np.int64)
                values[terms, rows] = weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * length[rows]))
                scores = shared(values[leaves[0]] * leaves[1][:, None])
                query, row = np.nonzero((scores >= least[:, None]) & (scores > 0))
                new = np.stack([query, batch.column("doc_id").to_numpy()[row], scores[query, row]])
                best = np.concatenate([best, new], axis=1)
                best = best[:, np.lexsort((best[1], -best[2], best[0]))]
                place = np.arange(best.shape[1]) - np.searchsorted(best[0], best[0])
                least[best[0, place == k - 1]] = best[2, place == k - 1]
                best = best[:, place < k]
        query = pa.array(ids[best[0]], mask=ids[best[0]] == -(1 << 63))
        yield pa.RecordBatch.from_arrays([query, pa.array(best[1]), pa.array(best[2])], names=["item_id", "doc_id", "score"])

    return matches.where("size(terms) > 0").mapInArrow(score, "item_id long, doc_id long, score long")
