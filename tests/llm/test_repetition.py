"""Periodic runs against brute force, on texts made up here."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from meterline.llm import repetition

ODD = [None, "", " \n\t ", "word", "a " * 5, "a " * 6, "b\x1fc d " * 4, "ß 漢字\n" * 3000, "x y z " * 2000 + "x y end"]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force(words, min_length=6, min_exponent=4):
    runs, n = [], len(words)
    for q in range(1, n // min_exponent + 1):
        start = 0
        while start + q < n:
            end = start
            while end + q < n and words[end] == words[end + q]:
                end += 1
            if end + q - start >= max(min_length, min_exponent * q):
                stretch = words[start : end + q]
                if not any(r[0] <= start and r[0] + r[1] >= end + q and q % r[2] == 0 for r in runs) and all(stretch[p:] != stretch[:-p] for p in range(1, q)):
                    runs.append((start, end + q - start, q))
            start = end + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("seed", range(6))
def test_lyndon_lengths_equal_brute_force(seed):
    rng = random.Random(seed)
    texts = [[rng.randint(1, rng.choice([2, 3, 9])) for _ in range(rng.randint(1, 40))] for _ in range(20)] + [[1, 2] * 9, [3] * 12]
    values, expected = [0], [1]
    for text in texts:
        for i in range(len(text)):
            expected.append(next((j for j in range(1, len(text) - i) if text[i + j :] < text[i:]), len(text) - i))
        values += [*text, 0]
        expected.append(1)
    assert repetition.lyndon_lengths(np.array(values)).tolist() == expected


@pytest.mark.parametrize(("min_length", "min_exponent"), [(6, 4), (3, 3), (9, 3)])
def test_runs_equal_brute_force(min_length, min_exponent):
    rng = random.Random(min_length)
    texts = []
    for _ in range(400):
        words = []
        while len(words) < rng.choice([5, 30, 90]):
            part = [rng.choice("abcdef"[: rng.choice([1, 2, 3, 6])]) for _ in range(rng.randint(1, 7))]
            words += (part * 9)[: rng.randint(1, 6 * len(part))]
        texts.append(words)
    raw = [" ".join(t).encode() for t in texts]
    got = repetition.text_runs(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]), min_length, min_exponent)
    for row, words in enumerate(texts):
        assert got.get(row, []) == brute_force(words, min_length, min_exponent), words


def test_only_the_first_period_of_a_run_stays(spark):
    texts = [*ODD, "see a b a b a b a b a then", "one  two\nthree", "p q p q p q p p p p p p p end"]
    docs = spark.createDataFrame([(i, t, "x", 7) for i, t in enumerate(texts)], "doc_id long, text string, runs string, period int")
    rows = repetition.collapse_repetition(docs).orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    for row, text in zip(rows, texts, strict=True):
        words = words_of(text)
        runs = brute_force(words) if len(words) < 2000 else [tuple(r) for r in row.runs]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(r) for r in row.runs] == runs and row.n_words == len(words)
        assert row.text == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert [tuple(r) for r in rows[7].runs] == [(0, 6000, 2)] and [tuple(r) for r in rows[8].runs] == [(0, 6002, 3)]
    assert rows[len(ODD)].text == "see a b then"
    assert repetition.collapse_repetition(docs.limit(0)).count() == 0
