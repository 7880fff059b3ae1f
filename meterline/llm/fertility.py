"""Quality rules from tokenizer fertility: how a public vocabulary takes a text apart."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.text import WHITE_SPACE, Hasher, chunks, distinct, shingles, spans
from meterline.llm.tokens import encoder
from meterline.sources.scratch import saved

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
NEW_LINE = np.arange(256) == ord("\n")

#: Words in a window whose repetition counts.
WINDOW = 8

MEASURES = ("chars_per_token", "fallback_share", "token_entropy")


@lru_cache(maxsize=1)
def _single_characters(folder: str | None) -> frozenset[str]:
    """The characters that the vocabulary with byte fallback has as pieces; it spells all others in bytes."""
    import sentencepiece

    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return frozenset(p for p in map(model.id_to_piece, range(model.get_piece_size())) if len(p) == 1)


def _fertility(text: str, encode, known: frozenset[str]) -> tuple[float, float, float]:
    ids = np.frombuffer(encode(text), "<u4").astype(np.uint16)
    if not len(ids):
        return 0.0, 0.0, 0.0
    spelt = 0 if text.isascii() else sum(text.count(c) * len(c.encode("utf-8", "replace")) for c in set(text) if ord(c) > 127 and c not in known)
    ids.sort(kind="stable")
    counts = np.diff(np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1], [True]])))
    entropy = np.log2(len(ids)) - float(counts @ np.log2(counts)) / len(ids)
    return len(text) / len(ids), spelt / len(ids), entropy / np.log2(len(ids)) if len(ids) > 1 else 0.0


def per_row(marked: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Marked bytes of each row."""
    return np.diff(np.concatenate([[0], np.cumsum(marked)])[offsets])


def measure(docs: DataFrame, doc_id: str, text: str, group: Column, tokenizer_dir: str | None) -> DataFrame:
    """Word, line and repetition counts and the three fertility measures of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, known = encoder(tokenizer_dir), _single_characters(tokenizer_dir)
        for batch in batches:
            for part, data, offsets in chunks(batch, "text"):
                n = part.num_rows
                hasher = Hasher(data)
                starts, ends, rows = spans(data, offsets, WHITE_SPACE)
                words = np.bincount(rows, minlength=n)

                line_starts, line_ends, line_rows = spans(data, offsets, NEW_LINE)
                filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
                line_rows = line_rows[filled]
                different = distinct(line_rows, hasher(line_starts[filled], line_ends[filled]))[0]
                twice = np.bincount(line_rows, minlength=n) - np.bincount(different, minlength=n)

                of, windows = shingles(hasher(starts, ends), rows, n, WINDOW)
                windows = (of.astype(np.uint64) << np.uint64(48)) | (windows >> np.uint64(16))
                ordered = np.sort(windows)
                again = ordered[1:][ordered[1:] == ordered[:-1]]
                at = np.flatnonzero(again[np.minimum(np.searchsorted(again, windows), len(again) - 1)] == windows) if len(again) else np.zeros(0, int)
                many = np.bincount(of, minlength=n)
                first = at - (np.cumsum(many) - many)[of[at]] + (np.cumsum(words) - words)[of[at]]
                edges = np.zeros(len(rows) + 1, np.int64)
                np.add.at(edges, first, 1)
                np.add.at(edges, first + WINDOW, -1)
                covered = np.bincount(rows[np.cumsum(edges)[:-1] > 0], minlength=n)

                letters = per_row(~WHITE_SPACE[data] & (data & 0xC0 != 0x80), offsets)
                fertility = np.array([_fertility(t or "", encode, known) for t in part.column("text").to_pylist()]).reshape(n, 3)
                values = [words, letters, per_row(SYMBOLS[data], offsets), twice, covered]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("group"), *[pa.array(v.astype(np.int64)) for v in values], *[pa.array(fertility[:, k]) for k in range(3)]],
                    names=["doc_id", "group", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", *MEASURES],
                )

    schema = "doc_id long, group string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, " + ", ".join(f"{m} double" for m in MEASURES)
    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), group.cast("string").alias("group")).mapInArrow(run, schema)


def judge_fertility(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    group: Column | None = None,
    width: float = 5.0,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Measure every text and decide whether to keep it.

    Returns `doc_id`, `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`, `n_repeat_words`, `base_failed`, the three
    measures and `kept`. A text fails at once with under 20 words or with over 30% of its words in repeated
    windows of eight.

    Of the others, each measure must lie in its band, which is the median of the text's `group` (its language; null is one
    more group) give or take `width` times half the middle half's spread, and a little wider for short texts. Bands follow from all texts
    that did not fail, so ordinary text of any language stays, however it differs from others.
    """
    measured = saved(measure(docs, doc_id, text, F.lit(None) if group is None else group, tokenizer_dir))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    measured = measured.withColumn("base_failed", failed)
    thirds = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    bands = measured.where("NOT base_failed").groupBy("group").agg(*[F.percentile_approx(m, thirds, 10_000).alias(f"{m}_band") for m in MEASURES])
    joined = measured.join(bands.withColumnRenamed("group", "of"), F.col("group").eqNullSafe(F.col("of")), "left").drop("of")
    kept = ~F.col("base_failed")
    short = F.sqrt(1 + 30 / F.greatest("n_words", F.lit(1)))  # few words vary more
    for m, least in zip(MEASURES, (0.02, 0.02, 0.05), strict=True):
        band = F.col(f"{m}_band")
        kept &= F.abs(F.col(m) - band[1]) <= width * short * F.greatest(F.lit(least), (band[2] - band[0]) / 2)
    return joined.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", *MEASURES, F.coalesce(kept, F.lit(False)).alias("kept"))
