"""Toxicity scores from the nearest labelled documents by TF-IDF cosine."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.groups import map_groups
from meterline.llm.sampling import bounded_sample
from meterline.llm.text import LOWER, PUNCTUATION, Hasher, chunks, shingles, spans
from meterline.sources.scratch import saved

#: Beside whole words, their first bytes are terms too, so that inflected forms meet.
STEMS = (4, 5, 6)

#: Examples in a block of the index, and neighbours that vote.
BLOCK, NEIGHBOURS = 64, 15

#: The weights of terms in more than this share of the examples are multiplied as a matrix, one block at a time.
COMMON = 1 / 16

#: Rows and text bytes that are split into terms at a time, small beside the index that every worker holds.
ROWS, BYTES = 512, 1 << 19

#: Terms are weighed in two to the power of this many parts, and fetched so many parts at a time.
PART_BITS, PARTS_AT_ONCE = 5, 4

#: Queries that are compared with the examples at a time.
TOGETHER = 256


def terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and term of every word and stem."""
    data = LOWER[data]
    starts, ends, rows = spans(data, offsets, PUNCTUATION)
    hasher = Hasher(data)
    of, found = [rows], [hasher(starts, ends)]
    for size in STEMS:
        long = ends - starts >= size
        of.append(rows[long])
        found.append(hasher(starts[long], starts[long] + size) ^ np.uint64(size))
    return np.concatenate(of), np.concatenate(found)


def sketches(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each row's smallest hash of three words, which near copies mostly share."""
    data = LOWER[data]
    starts, ends, rows = spans(data, offsets, PUNCTUATION)
    of, hashes = shingles(Hasher(data)(starts, ends), rows, len(offsets) - 1, 3)
    least = np.full(len(offsets) - 1, np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(least, of, hashes)
    return least


class BlockMaxIndex:
    """Example vectors as inverted lists, with each common term's largest weight in every block of examples.

    The lists of rare terms are short and give their part of all cosines. With the largest weights that part
    bounds the cosines of a block; blocks that can't hold a nearer neighbour are left out, so the result is exact.
    Only the lists are kept: a block's matrix of the common terms is built when it is needed, as all of them
    together would take more memory than the lists, and every worker holds the index.
    """

    def __init__(self, ends: np.ndarray, examples: np.ndarray, weights: np.ndarray, n_examples: int):
        """Term t has the examples and weights from `ends[t]` to `ends[t + 1]`."""
        self.ends, self.examples, self.weights, self.n_examples = ends, examples, weights, n_examples
        self.blocks = -(-n_examples // BLOCK)

    @cached_property
    def _common(self) -> tuple[np.ndarray, int, np.ndarray, np.ndarray, np.ndarray]:
        """Each term's place among the common ones or -1, and their number; cells of the blocks' matrices, their weights, and where each block begins."""
        sizes = np.diff(self.ends)
        common = sizes > COMMON * self.n_examples
        place = np.where(common, np.cumsum(common) - 1, -1).astype(np.int32)
        some = np.repeat(common, sizes)
        examples = self.examples[some]
        cells = np.repeat(place[common], sizes[common]) * np.int32(BLOCK) + (examples % BLOCK).astype(np.int32)
        by = np.argsort(examples // BLOCK, kind="stable")
        starts = np.searchsorted(examples[by] // BLOCK, np.arange(self.blocks + 1))
        return place, int(common.sum()), cells[by], self.weights[some].astype(np.float32)[by], starts

    def _matrix(self, block: int) -> np.ndarray:
        """Weights of the common terms in the examples of a block."""
        _, n_terms, cells, weights, starts = self._common
        dense, own = np.zeros((n_terms, BLOCK), np.float32), slice(starts[block], starts[block + 1])
        dense.reshape(-1)[cells[own]] = weights[own]
        return dense

    @cached_property
    def _largest(self) -> np.ndarray:
        """The common terms' largest weights in every block."""
        return np.stack([self._matrix(block).max(axis=1, initial=0) for block in range(self.blocks)], axis=1)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if not k.startswith("_")}

    def cosines(self, rows: np.ndarray, columns: np.ndarray, weights: np.ndarray, n_rows: int, k: int) -> np.ndarray:
        """Cosines of queries and examples, those of blocks without one of the k nearest left too low; entries are sorted by row."""
        place = self._common[0][columns]
        rare, width = place < 0, self.blocks * BLOCK
        found = np.zeros((n_rows, width))
        starts, factors = self.ends[columns[rare]], weights[rare].astype(np.float32)
        sizes = self.ends[columns[rare] + 1] - starts
        cuts = np.searchsorted(rows[rare], np.arange(n_rows + 1))
        for row in np.flatnonzero(np.diff(cuts)):
            own = slice(cuts[row], cuts[row + 1])
            at = np.repeat(starts[own] - np.cumsum(sizes[own]) + sizes[own], sizes[own])
            at += np.arange(len(at))
            found[row] = np.bincount(self.examples[at], self.weights[at] * np.repeat(factors[own], sizes[own]), width)
        query = np.zeros((n_rows, len(self._largest)), np.float32)
        query[rows[~rare], place[~rare]] = weights[~rare]
        bounds = query @ self._largest + found.reshape(n_rows, self.blocks, BLOCK).max(axis=2)
        done = np.zeros((n_rows, self.blocks), bool)
        done[np.arange(n_rows), bounds.argmax(axis=1)] = True
        for some in (done, None):
            if some is None:
                least = np.array([np.partition(row, -k)[-k] if k <= width else 0.0 for row in found])
                some = ~done & (bounds * (1 + 1e-5) >= least[:, None]) & (bounds > 0)
            for block in np.flatnonzero(some.any(axis=0)):
                who, own, dense = some[:, block], slice(block * BLOCK, (block + 1) * BLOCK), self._matrix(block)
                if 2 * who.sum() > n_rows:  # cheaper for all queries than to copy most of them
                    found[who, own] += (query @ dense)[who]
                else:
                    found[who, own] += query[who] @ dense
        return found

    def nearest_of_all(self, rows: np.ndarray, columns: np.ndarray, weights: np.ndarray, n_rows: int, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Each query that has terms, with its `nearest`; entries are sorted by row."""
        for first in range(0, n_rows, TOGETHER):
            own = slice(*np.searchsorted(rows, [first, first + TOGETHER]))
            if own.start == own.stop:
                continue
            cosines = self.cosines(rows[own] - first, columns[own], weights[own], min(TOGETHER, n_rows - first), k)
            for row in np.unique(rows[own]):
                mine = cosines[row - first]
                least = np.partition(mine, -k)[-k] if k < len(mine) else 0.0
                some = np.flatnonzero((mine > 0) & (mine >= least - 1e-6))
                best = some[np.lexsort((some, -np.round(mine[some], 6)))[:k]]
                yield int(row), best, mine[best]

    def nearest(self, columns: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k examples of the largest positive cosine, and these cosines; ties go to the earlier example."""
        for _, found, scores in self.nearest_of_all(np.zeros(len(columns), np.int64), columns, weights, 1, k):
            return found, scores
        return np.zeros(0, np.int64), np.zeros(0)


def term_counts(rows: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The different terms; then row, index among these terms and count of each term of a row, by row."""
    kinds, at = np.unique(found, return_inverse=True)
    cells, counts = np.unique(rows * max(len(kinds), 1) + at, return_counts=True)
    return kinds, cells // max(len(kinds), 1), cells % max(len(kinds), 1), counts


def unit_vectors(rows: np.ndarray, columns: np.ndarray, counts: np.ndarray, idf: np.ndarray, n_rows: int) -> np.ndarray:
    """TF-IDF weights of vectors of length 1."""
    weights = (1 + np.log(counts)) * idf[columns]
    return weights / np.sqrt(np.bincount(rows, weights**2, n_rows))[rows]


def marks(ones: np.ndarray, zeros: np.ndarray, n_ones: int, n_zeros: int) -> np.ndarray:
    """Log-likelihood ratio of terms that are more frequent under label 1 than under label 0; 0 for others."""
    expected = (ones + zeros) * (n_ones / max(1, n_ones + n_zeros))
    rest = ones + zeros - expected
    ratio = ones * np.log(np.maximum(ones, 1) / np.maximum(expected, 1e-9)) + zeros * np.log(np.maximum(zeros, 1) / np.maximum(rest, 1e-9))
    return np.where(ones > expected, 2 * np.maximum(ratio, 0), 0.0)


def build_index(examples: DataFrame, ids: np.ndarray, labels: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, BlockMaxIndex]:
    """All terms of the examples in order, their idf, and the index of the examples' unit vectors.

    Terms are dealt by their upper bits into parts that tasks weigh; only finished lists reach the driver, as each
    entry's example number and weight. `first` tells which examples count in the idf.
    """
    order = np.argsort(ids)
    n_ones, n_zeros = int((first & (labels == 1)).sum()), int((first & (labels == 0)).sum())

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, BLOCK) for whole in batches for at in range(0, whole.num_rows, BLOCK)):
            lists = batch.column("terms")
            rows = np.repeat(np.arange(batch.num_rows), np.asarray(lists.value_lengths()))
            found, counts = lists.flatten().to_numpy().view(np.uint64), batch.column("counts").flatten().to_numpy()
            example = order[np.searchsorted(ids[order], batch.column("doc_id").to_numpy())]
            part = (found >> np.uint64(64 - PART_BITS)).astype(np.int64)
            by = np.lexsort((rows, part))
            cells, starts = np.unique((part * batch.num_rows + rows)[by], return_index=True)
            ends = pa.array(np.append(starts, len(by)).astype(np.int32))
            columns = [pa.array(cells // batch.num_rows), pa.array(example[cells % batch.num_rows].astype(np.int32))]
            columns += [pa.ListArray.from_arrays(ends, pa.array(x[by])) for x in (found.view(np.int64), counts)]
            yield pa.RecordBatch.from_arrays(columns, names=["part", "example", "terms", "counts"])

    def weigh(part: pa.Table) -> pa.Table:
        lists = part.column("terms").combine_chunks()
        example = np.repeat(part.column("example").to_numpy(), np.asarray(lists.value_lengths()))
        found, columns, sizes = np.unique(lists.flatten().to_numpy().view(np.uint64), return_inverse=True, return_counts=True)
        ones, zeros = (np.bincount(columns[(first & (labels == k))[example]], minlength=len(found)) for k in (1, 0))
        idf = (1 + np.log((n_ones + n_zeros + 1) / (ones + zeros + 1))) * (1 + np.sqrt(marks(ones, zeros, n_ones, n_zeros)))
        weights = (1 + np.log(part.column("counts").combine_chunks().flatten().to_numpy())) * idf[columns]
        by = np.lexsort((example, columns))
        one = lambda x: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.array(x))
        values = [found.view(np.int64), idf, sizes.astype(np.int32), example[by].astype(np.int32), weights[by].astype(np.float32)]
        return pa.table([part.column("part").slice(0, 1), *map(one, values)], names=["part", "terms", "idf", "sizes", "examples", "weights"])

    dealt = examples.where("size(terms) > 0").mapInArrow(deal, "part long, example int, terms array<long>, counts array<int>")
    lists = "terms array<long>, idf array<double>, sizes array<int>, examples array<int>, weights array<float>"
    parts = saved(map_groups(dealt, ["part"], weigh, f"part long, {lists}"))
    n, lengths, at = int(parts.agg(F.coalesce(F.sum(F.size("examples")), F.lit(0))).first()[0]), np.zeros(len(ids)), 0
    numbers, weights = np.empty(n, np.min_scalar_type(len(ids))), np.empty(n, np.float32)
    others = [(np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int32))]
    for first_part in range(0, 1 << PART_BITS, PARTS_AT_ONCE):  # the driver never holds a second copy of all lists
        some = parts.where(F.col("part").between(first_part, first_part + PARTS_AT_ONCE - 1)).orderBy("part").toArrow()
        found, idf, sizes, own, values = (some.column(c).combine_chunks().flatten().to_numpy() for c in ("terms", "idf", "sizes", "examples", "weights"))
        numbers[at : at + len(own)], weights[at : at + len(own)] = own, values
        lengths += np.bincount(own, values.astype(float) ** 2, len(ids))
        others.append((found.copy(), idf.copy(), sizes.copy()))
        at += len(own)
    vocabulary, idf, sizes = map(np.concatenate, zip(*others, strict=True))
    for at in range(0, n, 1 << 20):
        weights[at : at + (1 << 20)] /= np.sqrt(lengths[numbers[at : at + (1 << 20)]])
    return vocabulary.view(np.uint64), idf, BlockMaxIndex(np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]), numbers, weights, max(1, len(ids)))


def toxicity_scorer(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    sample: int = 4000,
    threshold: float = 0.3,
) -> Callable[[str], Column]:
    """A function of a text column, with fields `score`, `predicted` and `evidence`, the ids of the nearest examples.

    Examples are about `sample` documents of each label (0, 1) in `labels`; only their texts leave `docs`. All their words and
    word beginnings are terms, weighted by idf and more the clearer they mark label 1. Near copies count once
    in these weights, as many copies of one text would make all its words look like marks.
    The nearest examples vote by the fourth power of their cosine, so that a copy outweighs distant ones, each standing for as
    many labelled rows as it was drawn from. Texts without any term, empty ones too, get the share of label 1 among
    labelled texts without one.

    Labels without id or document and documents without text are left out; a document with both labels counts as
    labelled 1, and repeated rows of one as one example. With nothing labelled 1 all scores are 0.
    """
    rows = labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull())
    rows = rows.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(label).cast("long").alias("label"))
    sizes = {k: n for k, n in rows.groupBy("label").count().collect()}
    picked = F.broadcast(bounded_sample(rows, "label", "doc_id", sample).groupBy("doc_id").agg(F.max("label").alias("label")))
    texts = docs.where(F.col(text).isNotNull()).select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    drawn = texts.join(picked, "doc_id").select("doc_id", "text", "label")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in chunks(batch, "text", BYTES):
                found, of, at, counts = term_counts(*terms(data, offsets))
                ends = pa.array(np.concatenate([[0], np.cumsum(np.bincount(of, minlength=part.num_rows))]).astype(np.int32))
                lists = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in (found[at].view(np.int64), counts.astype(np.int32))]
                sketch = pa.array(sketches(data, offsets).view(np.int64))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("label"), sketch, *lists], names=["doc_id", "label", "sketch", "terms", "counts"])

    described = drawn.mapInArrow(describe, "doc_id long, label long, sketch long, terms array<long>, counts array<int>")
    examples = saved(described.dropDuplicates(["doc_id"]))
    known = examples.select("doc_id", "label", "sketch", F.size("terms").alias("length")).orderBy("label", "sketch", "doc_id").toArrow()
    ids, labels, sketch, length = (known.column(c).to_numpy() for c in ("doc_id", "label", "sketch", "length"))
    stands = np.array([sizes.get(k, 0) / max(1, int((labels == k).sum())) for k in (0, 1)])
    silent = stands[labels[length == 0]]
    otherwise = float((silent * labels[length == 0]).sum() / silent.sum()) if len(silent) else 0.0
    first = np.concatenate([[True], (labels[1:] != labels[:-1]) | (sketch[1:] != sketch[:-1])])[: len(ids)]
    # a broadcast is read once by every worker; in the function itself its pickled form would stay in memory too
    built = docs.sparkSession.sparkContext.broadcast(build_index(examples, ids, labels, first))

    kinds = pa.struct([("score", pa.float64()), ("predicted", pa.int32()), ("evidence", pa.list_(pa.int64()))])

    def score(texts: pa.Array) -> pa.Array:
        vocabulary, idf, index = built.value
        out = []
        slices = (pa.RecordBatch.from_arrays([texts.slice(at, ROWS)], names=["text"]) for at in range(0, len(texts), ROWS))
        for part, data, offsets in chain.from_iterable(chunks(some, "text", BYTES) for some in slices):
            found, of, at, counts = term_counts(*terms(data, offsets))
            place = np.searchsorted(vocabulary, found)
            known = np.append(vocabulary, np.uint64(0))[place] == found
            known &= place < len(vocabulary)
            there = known[at]
            of, columns = of[there], place[at[there]]
            weights = unit_vectors(of, columns, counts[there], idf, part.num_rows)
            scores, shown = np.full(part.num_rows, otherwise), [[]] * part.num_rows
            for row, near, cosines in index.nearest_of_all(of, columns, weights, part.num_rows, NEIGHBOURS):
                votes = cosines**4 * stands[labels[near]]
                scores[row] = (votes @ labels[near]) / votes.sum() if len(near) else otherwise
                shown[row] = ids[near[:3]].tolist()
            out.append(pa.StructArray.from_arrays([pa.array(scores), pa.array((scores >= threshold).astype(np.int32)), pa.array(shown, pa.list_(pa.int64()))], fields=list(kinds)))
        return pa.concat_arrays(out) if out else pa.array([], kinds)

    return F.arrow_udf(score, "score double, predicted int, evidence array<long>")


def score_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """Score every document by `toxicity_scorer`: `doc_id`, `score`, `predicted`, `evidence`."""
    scorer = toxicity_scorer(docs, labels, doc_id, text, **options)
    return docs.select(F.col(doc_id).alias("doc_id"), scorer(text).alias("found")).select("doc_id", "found.*")
