"""The corpus pipeline on a small folder of tables with odd rows."""

from __future__ import annotations

import random

import corpus_pipeline

PASSAGE = "seven small boats left the old harbour before dawn and sailed north towards the ice"


def made_up_texts(n):
    draw = random.Random(5)
    return [" ".join(f"w{draw.randrange(100_000)}" for _ in range(60)) for _ in range(n)]


def test_clean_rows_survive_without_labels_and_ids(spark, scratch):
    texts = made_up_texts(40)
    # Ids repeat or are missing, and rows with a passage share them with clean ones.
    rows = [(None if k % 4 == 0 else k % 7, t, "en", f"s{k % 2}", len(t)) for k, t in enumerate(texts)]
    rows += [(None, f"{texts[0]} {PASSAGE}", "en", "s0", 1), (1, PASSAGE, None, None, 1), (2, texts[1], "en", "s1", 1), (3, None, None, "s0", None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE), (None, "x")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left.append(sorted(r["text"] or "" for r in docs.collect()))
    assert left[0] == sorted(t or "" for _, t, *_ in rows)
    assert left[1] == sorted({t or "" for _, t, *_ in rows})
    assert left[2] == sorted([*texts, ""])
    assert corpus_pipeline.run(spark, scratch).count() > len(texts)
