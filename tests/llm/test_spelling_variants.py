"""Spelling variants against a plain comparison of all pairs of words."""

from __future__ import annotations

import random

import pytest

from adlens.llm import spelling_variants


def edit_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    short, long = sorted((a, b), key=len)
    if len(long) - len(short) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(short, long, strict=False)) if x != y), len(short))
    return short[i + (len(short) == len(long)) :] == long[i + 1 :]


def plain_groups(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [o for o in counts if edit_apart(w, o)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[word] = best if best and counts[best] >= 10 * counts[word] else None
    out = {}
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        out[word] = (form[word], root, counts[word], len(near[word]), counts.get(form[word]))
    return out


def random_words(size: int, letters: str, lengths: tuple[int, int], most: int) -> dict[str, int]:
    rng = random.Random(size)
    return {"".join(rng.choices(letters, k=rng.randint(*lengths))): rng.choice([2, 3, 25, most]) for _ in range(size)}


CASES = {
    "many near words": random_words(400, "ab", (7, 10), 300),
    "accents": random_words(300, "aéß", (7, 8), 40),
    "long words": {"x" * a + c + "y" * b: 2 + 30 * (c == "") for a in (40, 41) for b in (60, 90) for c in ("", "é", "x", "yx")},
}


@pytest.mark.parametrize("block", [4096, 5])  # whole groups, and groups dealt into blocks
@pytest.mark.parametrize("case", CASES)
def test_groups_match_all_pairs(spark, case, block, monkeypatch):
    monkeypatch.setattr(spelling_variants, "BLOCK", block)
    counts = CASES[case]
    texts = spark.createDataFrame([(i, f"{w.capitalize() if w[0] < 'z' else w}. " * n, "x") for i, (w, n) in enumerate(counts.items())], "word long, text string, n string")
    assert {r[0]: tuple(r)[1:] for r in spelling_variants.group_variants(texts.repartition(4)).collect()} == plain_groups(counts)


def test_odd_texts(spark):
    rows = [(None,), ("",), ("short words only",), ("Éternel ÉTERNEL éternel éternel",), ("oncewritten 123",), ("w" * 50_000 + " " + "w" * 50_000,)]
    found = {r["word"]: tuple(r)[1:] for r in spelling_variants.group_variants(spark.createDataFrame(rows, "text string")).collect()}
    # Only A to Z are lower-cased, so "É" and "é" are a replacement apart.
    assert found.pop("w" * 50_000) == (None, "w" * 50_000, 2, 0, None)
    assert found == {"éternel": (None, "éternel", 2, 1, None), "Éternel": (None, "Éternel", 2, 1, None)}
    assert spelling_variants.group_variants(spark.createDataFrame([], "text string")).count() == 0
