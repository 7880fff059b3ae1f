"""Exact top products against brute force, on vectors made up here."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterline.llm import inner_product


@pytest.mark.parametrize("cells", [1 << 22, 2000])
def test_products_equal_brute_force(spark, monkeypatch, cells):
    monkeypatch.setattr(inner_product, "BLOCK_CELLS", cells)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(700, 16))
    vectors = np.round(vectors / np.linalg.norm(vectors, axis=1)[:, None], 2).astype(np.float32)
    vectors[100:160] = vectors[100]  # a group of copies, which tie
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] * 16, [], [3.0, -2.0]]
    listed = [v.tolist() for v in vectors] + odd
    rows = spark.createDataFrame([(i, v, "x", 1) for i, v in enumerate(listed)], "vec_id long, embedding array<float>, rank string, block int")
    got = inner_product.largest_inner_products(rows.repartition(7), F.col("vec_id") % 20 == 0).collect()
    usable = {i: np.floor(256 * np.array((v + [0] * 16)[:16], float)).astype(int) for i, v in enumerate(listed) if v is not None and None not in v and np.isfinite(v).all()}
    expected = []
    for q in usable:
        if q % 20 == 0:
            best = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)[:5]
            expected += [(q, r + 1, i, -s) for r, (s, i) in enumerate(best)]
    assert sorted(tuple(r) for r in got) == expected and len(expected) > 170
    assert inner_product.largest_inner_products(rows.limit(0), F.col("vec_id") % 20 == 0).count() == 0
    assert inner_product.largest_inner_products(rows.limit(3), F.lit(True)).count() == 6


def test_best_products_of_a_group_of_near_copies():
    rng = np.random.default_rng(5)
    vectors = rng.integers(-60, 60, (3000, 32))
    vectors[:8] = vectors[0] + rng.integers(-2, 3, (8, 32))
    index = inner_product.ImpactIndex(np.arange(3000), vectors)
    found, scores = index.best(0, vectors[0], 5)
    products = vectors @ vectors[0]
    assert scores.tolist() == sorted(products[1:], reverse=True)[:5] and (products[found] == scores).all()
