"""Ranked search against brute force, on texts made up here."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from meterline.llm import ranking

ODD = [None, "", " ?! ", "word", "word", "long " * 30_000, "ÄÖ ß 漢字 İ 7up"]


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def brute_force(docs, items, k=10):
    counted = {d: Counter(terms(t)) for d, t in docs}
    n_docs, total = sum(bool(c) for c in counted.values()), sum(c.total() for c in counted.values())
    held = Counter(t for c in counted.values() for t in c)
    out = []
    for item, text in items:
        scores = []
        for d, c in counted.items():
            m = 25 + 75 * c.total() * n_docs // max(total, 1)
            scores.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (1000000000 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text)), d))
        out += [(item, i + 1, d, -s) for i, (s, d) in enumerate(sorted(scores)[:k]) if s < 0]
    return sorted(out)


@pytest.mark.parametrize("terms_a_pass", [1 << 14, 60])
def test_ranks_equal_brute_force(spark, monkeypatch, terms_a_pass):
    monkeypatch.setattr(ranking, "TERMS_A_PASS", terms_a_pass)
    rng = random.Random(3)
    stock = [a + b for a in ["lo", "Re", "mi", "ta", "SO"] for b in ["rem", "x", "ne", "9", "é"]]
    text = lambda n: " ".join(rng.choice(stock[: rng.choice([5, 25])]) + rng.choice(["", ",", "-a"]) for _ in range(n))
    docs = list(enumerate([*ODD, *[text(rng.randint(1, 60)) for _ in range(150)]])) + [(500 + i, "tarem lorem") for i in range(30)]
    items = [(i, text(rng.randint(1, 40))) for i in range(20)] + [(90, "Tarem tarem"), (91, None), (92, "unseen"), (93, "long WORD word 漢字")]
    tables = spark.createDataFrame([(d, t, 1, "s") for d, t in docs], "doc_id long, text string, rank int, score string").repartition(5), spark.createDataFrame(items, "item_id long, text string")
    got = sorted(tuple(r) for r in ranking.rank_documents(*tables).collect())
    assert got == brute_force(docs, items)
    assert ranking.rank_documents(tables[0].limit(0), tables[1]).count() == ranking.rank_documents(tables[0], tables[1].limit(0)).count() == 0


def test_shared_sums_are_right_and_cheaper():
    rng = np.random.default_rng(1)
    common = [rng.choice(200, 12, replace=False) for _ in range(6)]
    sets = [np.unique(np.concatenate([*[common[i] for i in rng.choice(6, rng.integers(0, 4), replace=False)], rng.choice(200, 5)])) for _ in range(60)]
    shared = ranking.share_sums(np.repeat(np.arange(60), [len(s) for s in sets]), np.concatenate(sets))
    values = rng.integers(0, 1000, (shared.leaves, 7))
    assert (shared(values) == np.stack([values[s].sum(axis=0) for s in sets])).all()
    assert shared.additions < 0.7 * sum(len(s) - 1 for s in sets)
