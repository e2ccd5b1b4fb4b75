"""Turn raw documents into packed training sequences.

Toxic documents go first, then near duplicates, then documents that repeat the benchmark.
Secrets are cut out of what remains, and the result is packed. Each stage takes (spark, docs,
data_dir) and returns the documents that it keeps, with their columns; the last returns pieces
of training sequences. ``run`` writes each stage's result before the next one reads it, so a
lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.llm import curve_packing, ngram_join, positional_index, secret_scan, toxicity
from adlens.llm.storage import read_table, stored

TOKENIZER = "word_bpe_49k.json"
#: Words in a row that show a benchmark item to be repeated.
PASSAGE_WORDS = 10
#: A word as the search for benchmark items takes it.
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, learnt from all labels, doesn't reject."""
    model = toxicity.train(docs, read_table(spark, data_dir, "labels"))
    judged = toxicity.score(docs, model, ("_toxicity", "_toxic"))
    return judged.where("_toxic = 0").drop("_toxicity", "_toxic")


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a key of its own for each row, ``_row``, as ids may be null or repeated.

    It is stored, so that every later read finds the same keys.
    """
    return stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its five-word shingles.

    It is the one with the least id; rows without an id come last.
    """
    rows = numbered(docs)
    groups = ngram_join.link_documents(rows.select(F.col("_row").alias("doc_id"), "text"), n=5, percent=80)
    members = groups.select(F.col("doc_id").alias("_row"), "component_id").join(rows.select("_row", "doc_id"), "_row")
    order = Window.partitionBy("component_id").orderBy(F.col("doc_id").asc_nulls_last(), "_row")
    others = members.withColumn("_place", F.row_number().over(order)).where("_place > 1").select("_row")
    return rows.join(others, "_row", "left_anti").select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that neither repeat ten words in a row of a benchmark item nor consist mostly of items.

    A shorter item, such as "Yes" or "New York", stands in many clean texts. It only counts where
    the items found, taken together, make up more than half of a document's words.
    """
    rows = numbered(docs)
    # Items are told apart by keys of their own, those of short items below zero.
    key = F.monotonically_increasing_id()
    long_enough = F.regexp_count("text", F.lit(WORD)) >= PASSAGE_WORDS
    items = read_table(spark, data_dir, "benchmark").select(F.when(long_enough, key).otherwise(-1 - key).alias("item_id"), "text")
    found = positional_index.find_items(rows.select(F.col("_row").alias("doc_id"), "text"), items, window=PASSAGE_WORDS)
    repeated = F.aggregate("hits", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"])
    leaks = F.exists("items", lambda i: i >= 0) | (2 * repeated > F.col("n_words"))
    leaking = found.where(leaks).select(F.col("doc_id").alias("_row"))
    return rows.join(leaking, "_row", "left_anti").select(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    return secret_scan.redact(docs).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of 4096 tokens, a row for each piece of a document."""
    return curve_packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("benchmark", without_benchmark),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, data_dir)
