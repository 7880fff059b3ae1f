"""Language identification by rank-order profiles of character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.sampling import bounded_sample
from meterline.llm.text import CHUNK_ROWS, chunks

#: N-grams in a profile, and the longest n-gram.
PROFILE, LONGEST = 300, 3

UNDETERMINED = "und"


def _letters() -> np.ndarray:
    """For each character, itself if it is a letter or mark of a word, else a space; letters above U+FFFF share the code 0xFFFF."""
    return np.array([min(c, 0xFFFF) if chr(c).isalpha() or 0x300 <= c < 0x370 else 32 for c in range(0x110000)], np.uint64)


def ngram_counts(texts: list[str], letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, n-gram and count of all n-grams of 1 to LONGEST characters; a word is padded by one space on each side."""
    lowered = [f" {t.lower()} " for t in texts]
    rows = np.repeat(np.arange(len(lowered), dtype=np.uint64), [len(t) for t in lowered])
    code = np.frombuffer("".join(lowered).encode("utf-32-le", "replace"), "<u4")
    code = letters[code]
    keep = np.ones(len(code), bool)
    keep[1:] = (code[1:] != 32) | (code[:-1] != 32) | (rows[1:] != rows[:-1])
    rows, code = rows[keep], code[keep]
    packed = [(rows << np.uint64(48) | code)[code != 32]]
    for n in range(2, LONGEST + 1):
        gram = np.zeros(max(0, len(code) - n + 1), np.uint64)
        whole = rows[: len(gram)] == rows[n - 1 :]
        for k in range(n):
            part = code[k : len(code) - n + 1 + k]
            gram = gram << np.uint64(16) | part
            if 0 < k < n - 1:
                whole &= part != 32
        packed.append((rows[: len(gram)] << np.uint64(48) | gram)[whole])
    packed = np.sort(np.concatenate(packed))
    first = np.flatnonzero(np.concatenate([[True], packed[1:] != packed[:-1]])) if len(packed) else np.zeros(0, int)
    return (packed[first] >> np.uint64(48)).astype(np.int64), packed[first] & np.uint64((1 << 48) - 1), np.diff(np.append(first, len(packed)))


def most_frequent(rows: np.ndarray, counts: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Index and rank of each row's PROFILE most frequent n-grams; ties go by n-gram."""
    if counts.max(initial=0) > 0xFFFF:  # their order suffices; a text of 2 GB has fewer different counts
        counts = np.unique(counts, return_inverse=True)[1]
    rare = np.uint64(0xFFFF) - counts.astype(np.uint64)
    order = np.sort(rows.astype(np.uint64) << np.uint64(48) | rare << np.uint64(32) | np.arange(len(rows), dtype=np.uint64))
    index = (order & np.uint64(0xFFFFFFFF)).astype(np.int64)
    sizes = np.bincount(rows, minlength=n_rows)
    rank = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    top = rank < PROFILE
    return index[top], rank[top]


def language_profiles(labelled: DataFrame, text: str, lang: str, sample: int, doc_id: str) -> dict[str, np.ndarray]:
    """Each language's PROFILE most frequent n-grams, in order, over about `sample` documents of each."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, totals = _letters(), {}
        for batch in batches:
            for part, _, _ in chunks(batch, "text", 1_000_000):
                langs = np.array(part.column("lang").to_pylist(), object)
                for name in set(langs):
                    mine = part.filter(pa.array(langs == name)).column("text").to_pylist()
                    _, grams, counts = ngram_counts(["\n".join(t or "" for t in mine)], letters)
                    grams, counts = np.concatenate([totals.get(name, (grams[:0],))[0], grams]), np.concatenate([totals.get(name, (0, counts[:0]))[1], counts])
                    grams, at = np.unique(grams, return_inverse=True)
                    totals[name] = grams, np.bincount(at, counts).astype(np.int64)
        for name, (grams, counts) in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(grams)), pa.array(grams.view(np.int64)), pa.array(counts)], names=["lang", "gram", "n"])

    rows = bounded_sample(labelled.where(F.col(lang).isNotNull()).select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")), "lang", "id", sample)
    totals = rows.select("lang", "text").mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    best = totals.groupBy("lang").agg(F.expr(f"slice(array_sort(collect_list(struct(-n AS n, gram))), 1, {PROFILE})").alias("top"))
    return {name: np.array([x["gram"] for x in top], np.uint64) for name, top in sorted(best.collect())}


def identify_language(
    docs: DataFrame,
    labelled: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    sample: int = 3000,
) -> DataFrame:
    """Predict each document's language from its text: `doc_id`, `lang_pred`, `score`.

    A profile lists the most frequent n-grams of 1 to 3 characters in order. The distance of a document to
    a language sums how far each of its n-grams is out of place in that language's profile; one that
    the profile lacks counts as PROFILE places. The nearest language is predicted. The
    score is its share when every language weighs in by how much it is farther away; it is near 1 for a clear case.

    Profiles are learned from `labelled`, about `sample` documents a language, rows without text or language aside.
    A text that is null or has no letter gives `und` with score 0, as do all texts when nothing is labelled.
    """
    profiles = language_profiles(labelled, text, lang, sample, doc_id)
    names = np.array([*profiles, UNDETERMINED], object)
    known = np.unique(np.concatenate([*profiles.values(), np.zeros(1, np.uint64)]))
    places = np.full((len(known) + 1, len(profiles)), -1, np.int64)
    for k, grams in enumerate(profiles.values()):
        places[np.searchsorted(known, grams), k] = np.arange(len(grams))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = _letters()
        for batch in batches:
            for part, _, _ in chunks(batch, "text", 1_000_000):
                rows, grams, counts = ngram_counts([t or "" for t in part.column("text").to_pylist()], letters)
                top, rank = most_frequent(rows, counts, part.num_rows)
                at = np.minimum(np.searchsorted(known, grams[top]), len(known) - 1)
                at = np.where(known[at] == grams[top], at, len(known))
                place, owner = places[at], rows[top]
                far = np.where(place < 0, PROFILE, np.abs(place - rank[:, None]))
                distance = np.stack([np.bincount(owner, far[:, k], part.num_rows) for k in range(len(profiles))] or [np.zeros(part.num_rows)], axis=1)
                size = np.bincount(owner, minlength=part.num_rows)
                best = distance.argmin(axis=1)
                behind = (distance - distance.min(axis=1)[:, None]) / np.maximum(size, 1)[:, None] / PROFILE
                score = 1 / np.exp(-30 * behind).sum(axis=1)
                none = (size == 0) | (not profiles)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(names[np.where(none, len(profiles), best)].tolist(), pa.string()), pa.array(np.where(none, 0.0, score))],
                    names=["doc_id", "lang_pred", "score"],
                )

    assert CHUNK_ROWS <= 1 << 16  # rows take 16 bits beside an n-gram
    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(predict, "doc_id long, lang_pred string, score double")
