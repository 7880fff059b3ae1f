"""Every stage of the corpus pipeline acts on what the one before kept, on documents made up here."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from meterline.sources.scratch import saved

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def corpus():
    rng = random.Random(11)
    stock = [a + b for a in "ba de fi go lu ma ne pi ro su ta ve".split() for b in "lor mip ran sed tur vim".split()]
    prose = lambda n: " ".join(rng.choice(stock) for _ in range(n))
    passage = "\n".join(prose(8) for _ in range(4))
    texts = {i: f"{prose(60)}\n{prose(20)}" + (" grublen snarfo grublix" if i % 4 == 0 else "") for i in range(200)}
    texts |= {300: f"{prose(30)}\n{passage}", 301: f"{prose(30)}\n{passage}\n{prose(30)}", 302: passage}
    long = prose(200)
    texts |= {400: long, 401: f"{long} {prose(2)}", 402: f"{prose(1)} {long}"}
    return texts | {500: None, 501: "", 502: texts[1]}, passage


@pytest.mark.parametrize("empty", [False, True])
def test_stages_in_order(spark, scratch, empty):
    texts, passage = corpus()
    rows = [] if empty else [(i, t, None if i % 5 else "en", [None, "a", "b"][i % 3], len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{scratch}/documents.parquet")
    labels = [] if empty else [(i, 1, int(i % 4 == 0)) for i in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = saved(stage(spark, docs, scratch))
        if name != "packing":
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
            kept[name] = {r.doc_id: r.text for r in docs.collect()}
    if empty:
        assert docs.count() == 0
        return
    assert set(texts) - set(kept["toxicity"]) == {i for i in range(200) if i % 4 == 0}
    lines = kept["line_dedup"]
    assert passage in lines[300] and passage not in lines[301] and set(kept["toxicity"]) - set(lines) == {302, 500, 501}
    assert set(lines) - set(kept["near_copies"]) == {401, 402, 502}
    assert set(kept["source_mix"]) <= set(kept["near_copies"]) and len(kept["source_mix"]) > 100
    assert {r.doc_id for r in docs.select("doc_id").distinct().collect()} == set(kept["source_mix"])
    assert docs.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0
