"""Words of several scripts for the toxicity model. Insults are made up."""

from __future__ import annotations

import random

from adlens.llm import toxicity
from adlens.llm.string_kernel import folded_words


def test_words_of_all_scripts_are_kept():
    assert folded_words("end—start i-d-i-o-t Édité “quoted”") == [b"end", b"start", b"idiot", b"edite", b"quoted"]
    assert folded_words("Дурак дурак") == [folded_words("дурак")[0]] * 2 and len(folded_words("дурак")[0]) == 5
    assert folded_words("漢字 \U0001f600") and folded_words("\U0001f600 ́ 12") == []


def test_an_insult_in_another_script_is_learnt(spark):
    rng = random.Random(2)
    clean = "солнце дорога вечер книга письмо город окно река зима чашка музыка".split()
    rows = []
    for i in range(120):
        words = rng.choices(clean, k=30)
        if i % 2:
            words[rng.randrange(30)] = "балбесина"
            words[rng.randrange(30)] = "балбесина"
        rows.append((i, " ".join(words), i % 2))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs.select("doc_id", "text"), docs.where("doc_id < 80").select("doc_id", "toxic"))
    found = toxicity.score(docs.where("doc_id >= 80"), model).collect()
    assert all(r["predicted"] == r["toxic"] for r in found)
    changed = spark.createDataFrame([(1, " ".join([*clean, "балxбесина", "балбе-сина", *clean]))], "doc_id long, text string")
    assert toxicity.score(changed, model).first()["predicted"] == 1
