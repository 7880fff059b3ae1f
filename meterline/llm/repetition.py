"""Stretches of words that repeat periodically, found as runs from Lyndon roots."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.text import WHITE_SPACE, Hasher, chunks, mixed, spans


def lyndon_lengths(values: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word that starts at each position, by Baier's grouping of suffixes.

    0 stands before, between and after the texts in `values`, and is less than every word. Suffixes start out grouped by
    their first word. Groups are taken from the highest down: every suffix of a group looks left for the nearest
    one in a lower group, whose known prefix grows by that of the group, and which moves to a new group just above its old one.
    When a group's turn comes, its suffixes' common prefix is their longest Lyndon word.
    """
    n, ends = len(values), int((values == 0).sum())
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    counts = np.diff(np.append(first, n))
    group = np.empty(n, np.int64)
    group[order] = np.repeat(first, counts)
    group = group.tolist()
    size = dict(zip(first.tolist(), counts.tolist(), strict=True))
    members = {int(g): part.tolist() for g, part in zip(first, np.split(order, first[1:]), strict=True)}
    length, left = [1] * n, list(range(n))
    for g in range(n - 1, ends - 1, -1):
        if g not in members:
            continue
        own = [i for i in members.pop(g) if group[i] == g]
        for i in own:
            left[i] = i - 1
        known, pointed = length[own[0]], {}
        for i in own:
            j = i - 1
            while (k := left[j]) != j:
                left[j] = left[k]
                j = k
            left[i] = j
            if group[j] >= ends:
                pointed[j] = pointed.get(j, 0) + 1
        moves: dict[tuple[int, int], list[int]] = {}
        for j, times in pointed.items():
            length[j] += times * known
            moves.setdefault((times, group[j]), []).append(j)
        for (_, old), some in sorted(moves.items(), reverse=True) if len(moves) > 1 else moves.items():
            if len(some) < size[old]:
                size[old] -= len(some)
                new = old + size[old]
                size[new], members[new] = len(some), some
                for j in some:
                    group[j] = new
    return np.array(length)


def find_runs(values: np.ndarray, min_length: int, min_exponent: int) -> list[tuple[int, int, int]]:
    """Start, length and period of every run in texts given as for `lyndon_lengths`, by period and start.

    The root of each run is a longest Lyndon word under one of the two orders of words, and words q apart that agree
    carry it to both sides. Runs count from `min_length` words and `min_exponent` periods, 3 at least, so that a root is followed by itself.
    """
    mirrored = np.where(values > 0, values.max(initial=0) + 1 - values, 0)
    roots = [lyndon_lengths(values), lyndon_lengths(mirrored)]
    starts, periods = np.concatenate([np.arange(len(values))] * 2), np.concatenate(roots)
    fits = (values[starts] > 0) & (starts + 2 * periods < len(values))
    starts, periods = starts[fits], periods[fits]
    lasts = starts + periods - 1
    same = (values[starts] == values[starts + periods]) & (values[lasts] == values[lasts + periods])
    starts, periods = starts[same], periods[same]
    order = np.lexsort((starts, periods))
    words, runs = values.tolist(), []
    period = end = 0
    for start, q in zip(starts[order].tolist(), periods[order].tolist(), strict=True):
        if q == period and start + q <= end:
            continue
        to = start
        while words[to] == words[to + q] and words[to]:
            to += 1
        if to - start < q:
            continue
        period, end = q, to + q
        while words[start - 1] == words[start - 1 + q] and words[start - 1]:
            start -= 1
        if end - start >= max(min_length, min_exponent * q):
            runs.append((start, end - start, q))
    return runs


def repeated_stretches(words: np.ndarray, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last word of each stretch in which every `width` words stand twice in their text."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    windows = mixed(rows[:n].astype(np.uint64))
    for k in range(width):
        windows = windows * np.uint64(0x9FB21C651E98DF25) + words[k : k + n]
    windows = mixed(windows)
    inside = rows[:n] == rows[width - 1 :]
    ordered = np.sort(windows[inside])
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    repeated = inside & (twice[np.minimum(np.searchsorted(twice, windows), len(twice) - 1)] == windows)
    linked = repeated[1:] & repeated[:-1] & (rows[1:n] == rows[: n - 1])
    return np.flatnonzero(repeated & ~np.append(False, linked)), np.flatnonzero(repeated & ~np.append(linked, False)) + width - 1


def text_runs(data: np.ndarray, offsets: np.ndarray, min_length: int, min_exponent: int) -> dict[int, list[tuple[int, int, int]]]:
    """Runs of the texts in one buffer: by row, start (word number), length and period, ordered by start and period.

    In a run of period q, every window that is at least 2q - 1 words shorter stands twice, so only stretches made of repeated windows are searched.
    """
    starts, ends, rows = spans(data, offsets, WHITE_SPACE)
    words = Hasher(data)(starts, ends)
    width = min(max(min_length, min_exponent * q) - 2 * q + 1 for q in range(1, min_length + 1))
    first, last = repeated_stretches(words, rows, width)
    long = last - first + 1 >= min_length
    first, last = first[long], last[long]
    if not len(first):
        return {}
    sizes = last - first + 2
    places = np.cumsum(sizes) - sizes + 1
    at = np.arange(sizes.sum()) - np.repeat(places - 1, sizes)
    at = np.where(at > 0, at - 1 + np.repeat(first, sizes), -1)
    values = np.zeros(len(at) + 1, np.int64)
    values[:-1][at >= 0] = np.unique(words[at[at >= 0]], return_inverse=True)[1] + 1
    begins = np.searchsorted(rows, np.arange(len(offsets) - 1))
    found: dict[int, list[tuple[int, int, int]]] = {}
    for start, length, period in find_runs(values, min_length, min_exponent):
        word = int(at[start])
        row = int(rows[word])
        found.setdefault(row, []).append((word - int(begins[row]), length, period))
    return {row: sorted(runs, key=lambda r: (r[0], r[2])) for row, runs in found.items()}


def collapse_repetition(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_length: int = 6, min_exponent: int = 4) -> DataFrame:
    """Find every periodic run of words and keep its first period only: `doc_id`, `n_words`, `runs`, `text`.

    A run is a stretch of consecutive words with smallest period `period`, at least `min_length` words and
    `min_exponent` (3 or more) periods long, that no neighbouring word extends. `runs` lists start (word number from 0), length and
    period by start, then period. `text` holds the words that stand in no run after its first period, joined by single spaces.

    Null, empty and blank texts have no run and an empty `text`. Each row is treated by itself, so repeated rows
    give equal results, and an empty table an empty one; other columns are left out. A text of any length is searched whole, by one task.
    """
    if min_exponent < 3:
        raise ValueError("min_exponent must be 3 or more")
    entry = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in chunks(batch, "text"):
                runs = text_runs(data, offsets, min_length, min_exponent)
                raw, kept, counts = data.tobytes(), [], []
                for row in range(part.num_rows):
                    words = raw[offsets[row] : offsets[row + 1]].split()
                    counts.append(len(words))
                    if row in runs:
                        keep = np.ones(len(words), bool)
                        for start, length, period in runs[row]:
                            keep[start + period : start + length] = False
                        words = [words[i] for i in np.flatnonzero(keep)]
                    kept.append(b" ".join(words))
                listed = [[dict(zip(("start", "length", "period"), r, strict=True)) for r in runs.get(row, [])] for row in range(part.num_rows)]
                columns = [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(listed, pa.list_(entry)), pa.array(kept, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "runs", "text"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string")
