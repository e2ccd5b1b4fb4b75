"""Word languages: the probabilities against all labellings, and held-out texts."""

from __future__ import annotations

import itertools
import os

import numpy as np
import pytest

from adlens.llm import queries, word_languages

SCHEMA = "doc_id long, text string, lang string, score string"
ENGLISH = "the of and thing with that from which there other would about could people first water"
GERMAN = "der die und nicht mit eine auch noch schon über wird können großen zwischen straße heute"


def mixed(rng: np.random.Generator, words: str, size: int) -> str:
    return " ".join(rng.choice(words.split(), size))


@pytest.fixture(scope="module")
def model():
    rng = np.random.default_rng(5)
    texts = [mixed(rng, words, 40) for words in (ENGLISH, GERMAN) for _ in range(30)]
    return word_languages.fit(texts, ["en"] * 30 + ["de"] * 30)


@pytest.mark.parametrize(("words", "labels"), [(1, 2), (6, 3), (9, 2)])
def test_marginals_equal_the_sum_over_all_labellings(words, labels):
    rng = np.random.default_rng(words)
    scores, steps, initial = rng.normal(size=(words, labels)), rng.normal(size=(labels, labels)), rng.normal(size=labels)
    starts = rng.random(words) < 0.3
    starts[0] = True
    own, moves = np.zeros((words, labels)), np.zeros((labels, labels))
    for path in itertools.product(range(labels), repeat=words):
        total = sum(scores[t, y] + (initial[y] if starts[t] else steps[path[t - 1], y]) for t, y in enumerate(path))
        for t, y in enumerate(path):
            own[t, y] += np.exp(total)
            if not starts[t]:
                moves[path[t - 1], y] += np.exp(total)
    found, expected = word_languages.marginals(scores, starts, steps, initial)
    np.testing.assert_allclose(found, own / own[0].sum())
    np.testing.assert_allclose(expected, moves / own[0].sum(), atol=1e-12)


def test_text_that_changes_language(spark, model):
    text = "the people thing with water which 12 der große wird nicht über die Straße"
    row = word_languages.label_languages(spark.createDataFrame([(1, text, None, None)], SCHEMA), model).first()
    assert [(r["lang"], r["words"]) for r in row["runs"]] == [("en", 6), ("de", 7)]
    assert row["lang_pred"] == "de" and 0.4 < row["score"] < 0.7


def test_odd_texts(spark, model, monkeypatch):
    monkeypatch.setattr(word_languages, "SLICE", 1000)
    rows = [(1, None, "en", "a"), (2, "", "en", "b"), (3, "12 — 34", "en", "c"), (4, "漢字 \U0001f600", "zz", "d")]
    rows += [(None, "the water", None, None)] * 2 + [(5, "which " * 5000 + "x" * 3000, None, "e")]
    found = word_languages.label_languages(spark.createDataFrame(rows, SCHEMA).repartition(2), model)
    assert found.columns == ["doc_id", "text", "lang", "lang_pred", "score", "runs"]
    by_id = {r["doc_id"]: r for r in found.collect()}
    assert [by_id[i]["lang_pred"] for i in (1, 2, 3)] == ["und"] * 3 and by_id[1]["score"] == 0
    assert by_id[4]["lang_pred"] in ("en", "de") and sum(r["words"] for r in by_id[4]["runs"]) == 1
    assert by_id[5]["lang_pred"] == by_id[None]["lang_pred"] == "en" and found.count() == 7
    assert sum(r["words"] for r in by_id[5]["runs"]) == 5001


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert word_languages.train(none) is None and word_languages.fit(["12"], ["en"]) is None
    assert word_languages.label_languages(none, None).count() == 0


def test_slices_end_between_words(monkeypatch):
    monkeypatch.setattr(word_languages, "SLICE", 7)
    text = "one two threefourfive six 7 eight"
    parts = list(word_languages.slices(text))
    assert "".join(parts) == text and " ".join(parts).split() == text.split()


def test_held_out_documents_get_their_language(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = queries.document_languages(spark, folder).where("held_out").select("doc_id", "lang_pred")
    known = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").where("lang IS NOT NULL")
    right = [r["lang"] == r["lang_pred"] for r in found.join(known, "doc_id").collect()]
    assert len(right) > 250 and np.mean(right) > 0.98
