"""Vector codes against a plain k-means over whole numbers, odd rows included."""

from __future__ import annotations

import hashlib
import math
import os

import numpy as np
import pytest

from adlens.llm import queries, vector_codes

SCHEMA = "id long, v array<float>, label int, code string, row string"
NAN, INF = float("nan"), float("inf")


def plain_kmeans(vectors: np.ndarray, parts: int, entries: int, rounds: int):
    """Codes, errors and codebooks, comparing every part with every entry."""
    pieces = vectors.reshape(len(vectors), parts, -1)
    books = pieces[:entries].copy()
    for turn in range(rounds + 1):
        distance = ((pieces[:, None] - books[None]) ** 2).sum(axis=-1)
        codes = distance.argmin(axis=1)
        if turn < rounds:
            for e in range(len(books)):
                for p in range(parts):
                    if (codes[:, p] == e).any():
                        books[e, p] = pieces[codes[:, p] == e, p].sum(axis=0) // (codes[:, p] == e).sum()
    return codes, distance.min(axis=1).sum(axis=1), books


def test_masks_find_the_nearest_entry():
    rng = np.random.default_rng(3)
    for size in (1, 2, 16, 64):
        entries = rng.integers(-6, 6, (size, 5))
        parts = rng.integers(-8, 8, (500, 5))  # small numbers, so that many distances are equal
        distance = ((parts[:, None] - entries[None]) ** 2).sum(axis=-1)
        code, least = vector_codes.SortedEntries(entries).nearest(parts)
        assert (code == distance.argmin(axis=1)).all() and (least == distance.min(axis=1)).all()


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_embedding_codes_match_plain_kmeans(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    rows = sorted((r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[0])
    whole = np.array([[math.floor(4096 * x) for x in r[1]] for r in rows])
    codes, errors, books = plain_kmeans(whole, 8, 16, 6)
    digest = hashlib.sha256(",".join(str(x) for p in range(8) for e in range(16) for x in books[e, p]).encode()).hexdigest()
    by_label: dict = {}
    for (_, _, label), error in zip(rows, errors, strict=True):
        by_label[label] = by_label.get(label, 0) + int(error)
    expected = {r[0]: (bytes(c.tolist()).hex(), int(e), by_label[r[2]], digest) for r, c, e in zip(rows, codes, errors, strict=True)}
    assert {r[0]: tuple(r)[1:] for r in queries.embedding_codes(spark, folder).collect()} == expected


def test_odd_vectors(spark):
    rows = [
        (1, [0.5] * 16, 1, "old", "a"),
        (1, [0.5] * 16, 1, "old", "a"),  # a repeated row
        (None, [1.0] * 16, None, None, None),
        (3, None, 1, None, "b"),
        (4, [0.1] * 15 + [None], 1, None, "c"),
        (5, [0.1] * 15 + [NAN], 1, None, "d"),
        (6, [0.1] * 15 + [INF], 1, None, "e"),
        (7, [3e38] * 16, 2, None, "f"),
        (8, [0.5] * 3, None, None, "g"),
        (9, [], None, None, "h"),
    ]
    coded, books = vector_codes.compress(spark.createDataFrame(rows, SCHEMA).repartition(3), "id", "v")
    found = sorted(((r["row"], r["code"], r["error"]) for r in coded.collect()), key=str)
    # With fewer vectors than entries each is its own entry, so nothing is lost.
    assert [f[0] for f in found] == ["a", "a", "f", "g", "h", None]
    assert [f[2] for f in found] == [0, 0, 0, None, None, 0]
    assert found[0][1] == "00" * 8 and found[3][1] is None
    assert (books.decode(np.zeros((1, 8), int)) == 2048).all()
    totals = vector_codes.with_group_total(coded, "label", "error", "row").select("label", "row").distinct().collect()
    assert {tuple(r) for r in totals} == {(1, 0), (2, 0), (None, 0)}


def test_no_vectors(spark):
    coded, books = vector_codes.compress(spark.createDataFrame([], SCHEMA), "id", "v")
    assert coded.count() == 0 and books is None and coded.columns == ["id", "v", "label", "row", "code", "error"]
