"""Stages of the corpus pipeline on small rows."""

from __future__ import annotations

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string"
STORY = " ".join(f"w{i}x{i * 7 % 13}" for i in range(60))
OTHER = " ".join(f"v{i}" for i in range(60))
ITEM = " ".join(f"b{i}" for i in range(12))


def with_benchmark(spark, folder: str, texts: list[str]) -> str:
    spark.createDataFrame(list(enumerate(texts)), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def kept(stage, spark, rows: list[tuple], folder: str = "") -> list[tuple]:
    out = stage(spark, spark.createDataFrame(rows, SCHEMA).repartition(3), folder)
    assert out.columns == ["doc_id", "text", "lang"]
    return sorted(((r["doc_id"], r["text"]) for r in out.collect()), key=str)


def test_near_duplicates_go_by_row(spark):
    near = STORY + " end"
    rows = [(None, STORY, "a"), (None, near, "b"), (7, OTHER, "c"), (7, OTHER, "c"), (3, near, "d"), (5, STORY, "e"), (5, ITEM, "f"), (None, None, "g")]
    assert kept(corpus_pipeline.without_near_duplicates, spark, rows) == sorted([(3, near), (7, OTHER), (5, ITEM), (None, None)], key=str)


def test_benchmark_passages_go_by_row(spark, scratch):
    folder = with_benchmark(spark, scratch, [ITEM])
    rows = [(None, f"{STORY} {ITEM}", "a"), (5, f"{ITEM} {OTHER}", "b"), (5, STORY, "c"), (None, OTHER, "d")]
    assert kept(corpus_pipeline.without_benchmark, spark, rows, folder) == sorted([(5, STORY), (None, OTHER)], key=str)


def test_short_benchmark_items_only_count_in_documents_made_of_them(spark, scratch):
    folder = with_benchmark(spark, scratch, ["Yes", "New York", "Où est-il né?", ITEM])
    clean = [(1, f"{STORY} yes, in New York"), (2, f"{OTHER} Où est-il né?"), (3, None), (4, "")]
    leaking = [(5, "New York!"), (6, "1. Où est-il né? 2. New York"), (7, f"{STORY} {ITEM}")]
    rows = [(i, text, "a") for i, text in clean + leaking]
    assert kept(corpus_pipeline.without_benchmark, spark, rows, folder) == sorted(clean, key=str)
