"""Find personal data: fixed patterns, and what a trained character tagger adds."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.tagger import Tagger, character_codes, encode_characters

KINDS = ("email", "ip", "card", "phone")

#: Characters of a window, and of its overlap with the next one.
WINDOW, OVERLAP = 384, 48

#: Characters of a window to learn from, which is shorter, as every one costs several passes.
LESSON = 128

#: Windows that the tagger reads at once.
TOGETHER = 1024

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Kind, start and end.
Span = tuple[str, int, int]
SPANS = "array<struct<kind: string, start: long, end: long>>"


def _luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Kind, start and end of what the fixed patterns find, by kind and start."""
    found, done = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL.match(text[start - 1]):
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            done = domain.end()
            found.append(("email", start, done))
        at = text.find("@", max(at + 1, done))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.group().split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= sum("0" <= c <= "9" for c in m.group()) <= 15:
            found.append(("phone", *m.span()))
    return found


def _tags(length: int, spans: list[Span]) -> np.ndarray:
    """0 outside; 2k + 1 at the start of kind k and 2k + 2 inside it. A span that began earlier goes on with 2k + 2."""
    out = np.zeros(length, np.int64)
    for kind, a, b in spans:
        inside = 2 * KINDS.index(kind) + 2
        if not out[max(a, 0) : b].any():
            out[max(a, 0) : b] = inside
            if 0 <= a < length:
                out[a] = inside - 1
    return out


def draw_windows(text: str, spans: list[Span], most: int = 4) -> list[tuple[str, list[Span]]]:
    """Windows to learn from: one from anywhere in the text, and one about each of up to `most` spans, drawn by the text itself."""
    rng = random.Random(zlib.crc32(text.encode("utf-8", "replace")))
    last = max(0, len(text) - LESSON)
    starts = {rng.randint(0, last)}
    starts |= {min(max(0, a - rng.randrange(LESSON - OVERLAP)), last) for _, a, _ in rng.sample(spans, min(most, len(spans)))}
    return [(text[s : s + LESSON], [(k, a - s, b - s) for k, a, b in spans if a < s + LESSON and b > s]) for s in sorted(starts)]


def train_tagger(windows: list[tuple[str, list[Span]]], epochs: int = 8) -> Tagger:
    """A tagger from windows of text with their spans."""
    tagger = Tagger(2 * len(KINDS) + 1)
    if windows:
        tagger.fit(encode_characters([w for w, _ in windows], LESSON), np.array([_tags(LESSON, spans) for _, spans in windows]), epochs, rows=max(16, min(64, len(windows) // 32)))
    return tagger


def _pieces(tags: np.ndarray, chances: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
    """Kind, start, end and least probability of every stretch that one span's tags cover."""
    a = 0
    while a < len(tags):
        b = a + 1
        if tags[a]:
            inside = tags[a] + tags[a] % 2
            while b < len(tags) and tags[b] == inside:
                b += 1
            yield int(inside) // 2 - 1, a, b, float(chances[a:b].min())
        a = b


def _reconciled(pieces: list[tuple[int, int, int, float, bool, bool]], sure: float) -> list[Span]:
    """Spans from the pieces of all windows of a text: (kind, start, end, least probability, cut before, cut after).

    Pieces that two windows cut apart are joined again. Where windows disagree, the span with the
    higher least probability wins over all that overlap it.
    """
    whole, cut = [], {}
    for kind, a, b, least, before, after in pieces:  # in the order of windows
        if before:
            if kind not in cut or cut[kind][1] < a:
                continue
            a, least = cut[kind][0], min(least, cut[kind][2])
        if after:
            cut[kind] = (a, b, least)
        elif least >= sure:
            whole.append((-least, a, b, KINDS[kind]))
    kept: list[Span] = []
    starts: list[int] = []
    for _, a, b, kind in sorted(whole):
        at = bisect_left(starts, a)
        if (at == 0 or kept[at - 1][2] <= a) and (at == len(kept) or b <= kept[at][1]):
            starts.insert(at, a)
            kept.insert(at, (kind, a, b))
    return kept


def tagged_spans(tagger: Tagger, texts: list[str], sure: float) -> list[list[Span]]:
    """What the tagger is `sure` of in every text, read whole in overlapping windows."""
    codes = np.concatenate([np.zeros(0, np.uint8), *map(character_codes, texts)])
    lengths = np.array([len(t) for t in texts], np.int64)
    offsets, step = np.cumsum(lengths) - lengths, WINDOW - OVERLAP
    counts = np.where(lengths > 0, np.maximum(1, -(-(lengths - OVERLAP) // step)), 0)
    rows = np.repeat(np.arange(len(texts)), counts)
    starts = (np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)) * step
    found: list[list] = [[] for _ in texts]
    for first in range(0, len(rows), TOGETHER):
        row, start = rows[first : first + TOGETHER], starts[first : first + TOGETHER]
        left = np.minimum(lengths[row] - start, WINDOW)
        place = np.arange(WINDOW)
        window = np.where(place < left[:, None], codes[np.minimum((offsets[row] + start)[:, None] + place, len(codes) - 1)], 0)
        tags, chances = tagger.tag(window)
        for i in np.flatnonzero(tags.any(axis=1)):
            s, n = int(start[i]), int(left[i])
            for kind, a, b, least in _pieces(tags[i, :n], chances[i, :n]):
                found[row[i]].append((kind, s + a, s + b, least, a == 0 and s > 0, b == n and s + n < lengths[row[i]]))
    return [_reconciled(pieces, sure) for pieces in found]


def _apart(spans: list[Span], base: list[Span]) -> list[Span]:
    """The spans that overlap none of `base`."""
    ordered = sorted((a, b) for _, a, b in base)
    ends = np.maximum.accumulate([0] + [b for _, b in ordered])
    return [s for s in spans if ends[bisect_left(ordered, (s[2],))] <= s[1]]


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])))


def _learning_windows(texts: DataFrame, sample: int) -> list[tuple[str, list[Span]]]:
    """Up to `sample` windows with their spans from texts drawn by hash; patterns label the texts that come without `spans`."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                spans = pattern_spans(row["text"]) if row["spans"] is None else [(s["kind"], s["start"], s["end"]) for s in row["spans"]]
                drawn = draw_windows(row["text"], spans)
                inside = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in own] for _, own in drawn]
                kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
                yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in drawn], pa.string()), pa.array(inside, kind)], names=["window", "spans"])

    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30))
    share = min(1.0, 8 * sample / max(1, texts.count()))
    drawn = texts.where(place < int(share * (1 << 30))).where(F.col("spans").isNotNull() | F.col("text").rlike("[0-9@]"))
    windows = drawn.mapInArrow(cut, f"window string, spans {SPANS}")
    return [(r.window, [tuple(s) for s in r.spans]) for r in windows.orderBy(F.xxhash64("window"), "window").limit(sample).collect()]


def find_personal_data(
    docs: DataFrame,
    labelled: DataFrame | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
    sample: int = 2000,
    sure: float = 0.98,
    epochs: int = 8,
) -> DataFrame:
    """Personal data of every text: `doc_id`, `n_email`, `n_ip`, `n_card`, `n_phone`, `base_sha256`, `spans`.

    Fixed patterns find the base spans, which the counts and the checksum describe. A bidirectional LSTM with CRF
    transitions reads every text whole and adds spans that it is sure of and that overlap no base span. It is trained on
    `sample` windows of `labelled` (`text`, `spans`: array of kind, start, end); only such a table can teach it forms that the
    patterns don't know. Without one it learns from what the patterns find in `docs`.

    Spans are kind:start:end in characters, end exclusive, by kind and start. Null and empty texts have none, and an empty
    table gives no rows. Rows that repeat give repeated results. Long texts are read window by window; other columns are ignored.
    """
    if labelled is None:
        known = docs.where(F.col(text).isNotNull()).select(F.col(text).alias("text"), F.lit(None).cast(SPANS).alias("spans"))
    else:
        known = labelled.where("text IS NOT NULL").select("text", F.coalesce(F.col("spans").cast(SPANS), F.array().cast(SPANS)).alias("spans"))
    tagger = train_tagger(_learning_windows(known, sample), epochs)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [value or "" for value in batch.column("text").to_pylist()]
            base = [pattern_spans(words) for words in texts]
            everything = [own + _apart(more, own) for own, more in zip(base, tagged_spans(tagger, texts, sure), strict=True)]
            counts = [pa.array([sum(k == kind for k, _, _ in own) for own in base], pa.int64()) for kind in KINDS]
            sums = pa.array([hashlib.sha256(_joined(own).encode()).hexdigest() for own in base], pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *counts, sums, pa.array([_joined(own) for own in everything], pa.string())],
                names=["doc_id", *[f"n_{k}" for k in KINDS], "base_sha256", "spans"],
            )

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        search, "doc_id long, " + ", ".join(f"n_{k} long" for k in KINDS) + ", base_sha256 string, spans string"
    )
