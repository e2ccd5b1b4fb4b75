"""The operators applied to the tables of a data folder: each takes (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm import (
    curve_packing,
    fingerprints,
    main_text,
    ngram_join,
    positional_index,
    secret_scan,
    sharding,
    suffix_dedup,
    toxicity,
    vector_codes,
    web_archive,
    word_languages,
)
from adlens.llm.storage import read_table
from adlens.session import new_work_dir


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in five, by the CRC-32 of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of those not held out."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    model = toxicity.train(documents, labels.where(~held_out(F.col("doc_id"))))
    scored = toxicity.score(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(read_table(spark, data_dir, "pages"))


def web_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every web page, then list the records read back from the archive."""
    path = new_work_dir(spark, "web-archive")
    web_archive.write_archive(read_table(spark, data_dir, "pages"), path)
    return web_archive.read_archive(spark, path).select(
        "page_id", F.octet_length("html").cast("long").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, and its shard once one more is added."""
    return sharding.place_documents(read_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed into training sequences of 4096 tokens, a row for each piece."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = curve_packing.pack(read_table(spark, data_dir, "documents"), tokenizer)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat passages of the benchmark, and of which items."""
    found = positional_index.find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"])
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and an edited copy, with their likeness."""
    return fingerprints.fingerprint_edits(read_table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the known forms, and all spans."""
    found = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))
    names = F.array(*[F.lit(k) for k in secret_scan.KINDS])

    def kind(name: str) -> Column:
        wanted = secret_scan.KINDS.index(name)
        return F.size(F.filter("secrets", lambda s: s["kind"] == wanted)).cast("long")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")

    known = F.filter("secrets", lambda s: s["kind"] != secret_scan.KINDS.index("entropy"))
    return found.select(
        "doc_id",
        kind("assign").alias("n_assign"),
        kind("access").alias("n_access"),
        kind("hex").alias("n_hex"),
        F.sha2(listed(known), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share at least 85 % of their four-word shingles."""
    return ngram_join.link_documents(read_table(spark, data_dir, "documents"), n=4, percent=85)


def repeated_strings_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove strings of 50 bytes that a document with a smaller id already has."""
    kept = suffix_dedup.remove_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A short code for every embedding, with its error and that of all embeddings with its label."""
    coded, books = vector_codes.compress(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    rows = coded.select("vec_id", "label", "code", "error")
    digest = books.digest() if books else None
    return vector_codes.with_group_total(rows, "label", "error", "label_error").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).cast("string").alias("codebooks_sha256")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from two thirds of them, by the CRC-32 of their ids.

    Documents without an id count as held out.
    """
    documents = read_table(spark, data_dir, "documents")
    third = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    kept_back = F.coalesce(third == 1, F.lit(True))
    model = word_languages.train(documents.where(~kept_back))
    labelled = word_languages.label_languages(documents.select("doc_id", "text"), model)
    return labelled.select("doc_id", kept_back.alias("held_out"), "lang_pred", "score", "runs")
