"""Each text-preparation operator on small rows against a plain version, odd rows included."""

from __future__ import annotations

import os
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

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
    web_archive,
)

SCHEMA = "doc_id long, text string, start string"  # "start" clashes with names that operators use
WORDS = [f"w{i}x{i * 7 % 13}" for i in range(60)]
BASE = " ".join(WORDS)
ROWS = [
    (1, BASE, "a"),
    (2, BASE, "b"),
    (3, BASE.replace("w30x", "changed"), "c"),
    (4, None, None),
    (5, "", "d"),
    (6, " \n ", "e"),
    (7, "Ünïcode — 漢字 text", "f"),
    (8, "word " * 3000, "g"),
    (9, " ".join(reversed(WORDS)), "h"),
    (10, "short", "i"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_ngram_links_group_near_copies(docs, none):
    found = {r["doc_id"]: r for r in ngram_join.link_documents(docs, n=4, percent=80).collect()}
    assert [found[i]["component_id"] for i in range(1, 11)] == [1, 1, 1, 4, 5, 6, 7, 8, 9, 10]
    assert [found[i]["n_shingles"] for i in (1, 4, 6, 8, 10)] == [57, 0, 0, 1, 1]
    assert ngram_join.link_documents(none).count() == 0


def test_suffix_dedup_matches_brute_force(docs, none):
    found = {r["doc_id"]: r for r in suffix_dedup.remove_repeats(docs).collect()}
    seen: set[bytes] = set()
    for doc_id, text, _ in ROWS:
        data = (text or "").encode()
        covered = bytearray(len(data))
        own = [data[i : i + 50] for i in range(len(data) - 49)]
        for i, string in enumerate(own):
            if string in seen:
                covered[i : i + 50] = b"\1" * 50
        seen.update(own)
        assert bytes(found[doc_id]["kept"]) == bytes(b for b, c in zip(data, covered, strict=True) if not c)
    assert suffix_dedup.remove_repeats(none).count() == 0


def test_suffix_dedup_only_sorts_what_documents_share(spark):
    def shared(*texts: str) -> bool:
        documents = spark.createDataFrame([(i, i, t) for i, t in enumerate(texts)], "doc_id long, text_id int, text string")
        return bool(suffix_dedup._shared_samples(documents, 50).any())

    own = "the same words again and again, " * 50
    assert not shared(own, " ".join(WORDS))
    assert shared(own, " ".join(WORDS), own[7:60])


def test_positional_index_finds_phrases_and_near_ones(spark, docs, none):
    items = [(1, " ".join(WORDS[10:22])), (2, "SHORT!"), (3, None), (4, "absent words"), (5, "w1x7 w3x8")]
    items = spark.createDataFrame(items, "item_id long, text string")
    for block in (50_000, 2):  # one block, and several whose hits are merged
        found = {r["doc_id"]: r for r in positional_index.find_items(docs, items, block=block).collect()}
        assert found[1]["items"] == [1] and [tuple(h) for h in found[1]["hits"]] == [(10, 22)]
        assert found[10]["items"] == [2] and found[4]["n_words"] == 0 and not found[9]["items"]
    near = {r["doc_id"]: r["items"] for r in positional_index.find_items(docs, items, slop=1).collect()}
    assert near[1] == [1, 5]
    assert positional_index.find_items(none, items).count() == 0


def test_packing_keeps_every_token_once(docs, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = curve_packing.pack(docs, path, length=64).collect()
    for doc_id, text, _ in ROWS:
        own = sorted((r for r in pieces if r["doc_id"] == doc_id), key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(bytes(r["token_ids"]) for r in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    sizes = Counter()
    for r in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == sizes[r["sequence_id"]]
        sizes[r["sequence_id"]] += r["length"]
    assert all(n <= 64 and n & (n - 1) == 0 for n in sizes.values())
    assert curve_packing.pack(none, path).count() == 0


def test_hilbert_curve_moves_one_cell_at_a_time():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = curve_packing.hilbert_key(cells, 3)
    path = cells[np.argsort(keys)]
    assert sorted(keys) == list(range(512)) and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_fingerprints_estimate_generalised_jaccard(docs, none):
    found = {r["doc_id"]: r for r in fingerprints.fingerprint_edits(docs, ranges=4).collect()}
    assert found[1]["fingerprint"] == found[2]["fingerprint"] and found[1]["near_next"] == 1
    assert found[2]["near_next"] > 0.8 and found[7]["near_next"] == 0 and found[4]["near_next"] == 1
    assert found[4]["n_chars"] == 0 and len(found) == len(ROWS)
    each = {r["doc_id"]: r["fingerprint"] for r in fingerprints.fingerprint_texts(docs).collect()}
    assert each == {i: r["fingerprint"] for i, r in found.items()}
    assert fingerprints.fingerprint_edits(none).count() == 0


def test_secrets_are_found_and_redacted(spark):
    # Made-up credentials.
    key, token = "AKIA" + "Z9" * 8, "q7Zx2Lm9Kp4Vt8Rw3Ny6Bc1D"
    texts = [f"é {key} and api_key = 'abcdefgh1'", f"x {token} y", "secret: short", None, "123e4567-e89b-12d3-a456-426614174000", ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").withColumn("n_chars", F.lit(0))
    found = {r["doc_id"]: [tuple(s) for s in r["secrets"]] for r in secret_scan.find_secrets(docs).collect()}
    assert found == {0: [(2, 1, 22), (27, 0, 47)], 1: [(2, 3, 26)], 2: [], 3: [], 4: [], 5: []}
    clean = {r["doc_id"]: r for r in secret_scan.redact(docs).collect()}
    assert clean[0]["text"] == "é [secret] and [secret]'" and clean[1]["n_chars"] == 12 and clean[3]["text"] is None


def test_toxicity_learns_insults_with_gaps(spark, none):
    # Invented sentences; every third has an insult.
    plain = ["the river runs past the old mill", "we met near the garden gate", "rain fell on the quiet town"]
    rows = [(i, f"{plain[i % 3]} {'you idiot and moron' if i % 3 == 0 else 'number ' + str(i)}", "x") for i in range(60)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(60)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    odd = [(1, "such an i d i o t", ""), (2, "such a mor-on and idxiot", ""), (3, "the old town gate", ""), (4, None, ""), (5, "", "")]
    judged = toxicity.score(spark.createDataFrame(odd, SCHEMA), model)
    assert {r["doc_id"]: r["predicted"] for r in judged.collect()} == {1: 1, 2: 1, 3: 0, 4: 0, 5: 0}
    assert toxicity.train(docs, labels.where("toxic = 1")) is None and toxicity.score(none, model).count() == 0


def test_main_text_leaves_out_what_surrounds_the_article():
    article = "<article><h1>A &amp; B</h1><p>First  paragraph,<br>two lines.<p>Short.</p></article>"
    around = '<nav><a>Home</a></nav><div class="cookie-notice">Accept all</div>{}<div id="comments"><p>Nice!</p></div><footer>x</footer>'
    page = f"<html><head><title>t</title><script>var a='</p>';</script></head><body>{around.format(article)}</body></html>"
    assert main_text.main_text(page) == "A & B\n\nFirst paragraph, two lines.\n\nShort."
    assert main_text.main_text(None) == main_text.main_text("") == "" and main_text.main_text("<<p>a") == "<\n\na"


def test_main_text_keeps_all_of_a_nested_article():
    long, menu = "Many words of the story. " * 40, '<div><a href="/">Home</a></div>' * 9
    body = f"<h1>Title</h1><p>Lead.</p><div><p>{long}</p><p>{long}</p></div><p>The end.</p>"
    whole = f"Title\n\nLead.\n\n{long.strip()}\n\n{long.strip()}\n\nThe end."
    for tag in ("article", "main"):
        assert main_text.main_text(f"<body>{menu}<{tag}>{body}</{tag}></body>") == whole
    sections = f"<section><p>{long}</p></section><section><p>{long[:150]}</p></section>"
    for tag in ("article", "div"):
        assert main_text.main_text(f"<body>{menu}<{tag}>{sections}</{tag}></body>").endswith(f"{long.strip()}\n\n{long[:150].strip()}")


def test_main_text_keeps_an_article_in_a_marked_wrapper():
    # An invented page with reader comments longer than its article.
    story, reply = "Many words of the story. " * 9, "A long reply to it. " * 90
    comments = f'<div id="comments" class="comments-area"><div class="comment"><article>{reply}</article></div><p>{reply}</p></div>'
    for article in (f"<article><h1>Title</h1><p>{story}</p></article>", f"<main><h1>Title</h1><p>{story}</p></main>", f"<h1>Title</h1><p>{story}</p>"):
        for start in ('<div class="content-sidebar-wrap">', '<div class="content has-sidebar">', '<div class="post comments-open">', '<div class="sidebar">', '<form id="page">', "<div>"):
            end = "</form>" if "form" in start else "</div>"
            for page in (f"{start}{article}{comments}{end}", f"{start}{article}{end}{comments}"):
                page = f'<body><nav>Home</nav><div class="cookie-notice">{reply}</div>{page}<form><p>Search</p></form></body>'
                assert main_text.main_text(page) == f"Title\n\n{story.strip()}", page
    assert main_text.main_text(f'<article class="post comments-open"><p>{story}</p></article>{comments}') == story.strip()


def test_archive_round_trip(spark, scratch):
    pages = [(2, "http://a/ b", "<p>é</p>"), (1, None, "<p>é</p>"), (3, "http://c", None), (4, "http://d", "")]
    pages = spark.createDataFrame(pages, "page_id long, url string, html string")
    web_archive.write_archive(pages, f"{scratch}/archive")
    found = {r["page_id"]: r for r in web_archive.read_archive(spark, f"{scratch}/archive").collect()}
    kinds = {i: (r["record_type"], r["refers_to"], r["html"]) for i, r in found.items()}
    assert kinds == {1: ("response", None, "<p>é</p>"), 2: ("revisit", 1, "<p>é</p>"), 3: ("response", None, ""), 4: ("revisit", 3, "")}


def test_shards_only_lose_rows_to_a_new_one(spark, docs):
    many = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text")).unionByName(docs.select("doc_id", "text"))
    rows = sharding.place_documents(many).collect()
    assert len(rows) == 4010 and {r["grown_shard"] for r in rows if r["grown_shard"] != r["shard"]} == {8}
    for shard in range(8):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots))) and 400 < len(slots) < 600
    assert {(r["size"], r["text_crc32"]) for r in rows if 20 < r["doc_id"]} == {(3, zlib.crc32("é".encode()))}
