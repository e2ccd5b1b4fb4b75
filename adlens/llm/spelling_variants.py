"""Group spelling variants: words that one inserted, deleted or replaced character sets apart.

Two words are near when their common prefix and common suffix together reach the length of the
longer word less one. To find such pairs, only words that agree everywhere but in one stretch
are compared: a word is cut into stretches of two characters, and for each one it gets a key
made of what lies before and behind it. Near words share the key of the stretch that holds their
difference. Words with the same key form tiles, padded matrices of code points, whose rows are
compared with each other. An alphabet leaves few ways to fill two characters, so tiles stay small
however many words there are. Where a key still has many words (long words have longer
stretches), they are dealt into blocks, and each pair of blocks is a tile of its own.

Each word points to its most frequent near word, its form, if that is far more frequent: most
likely the word is a misspelling of it. The root is the end of that chain.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.storage import stored

LETTERS = r"A-Za-zÀ-ÿ"
SHORTEST = 7
#: Occurrences from which a word counts, and how many times more frequent its form must be.
LEAST = 2
RATIO = 10
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Most stretches of a word; words of more than twice as many characters have longer stretches.
STRETCHES = 32
#: Words of a key that make up a block.
BLOCK = 4096
#: Side of all words in a tile that is one block; where a tile joins two, they are 0 and 1.
WHOLE = 2
KEYED = "place int, key long, word string, n long"
NEAR = "word string, near string, near_n long"
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def count_words(texts: DataFrame) -> DataFrame:
    """The words of all rows' ``text`` with their number ``n``; A to Z are lower-cased.

    Words are maximal runs of Latin letters. Those that are short or occur once are left out.
    """
    runs = F.explode(F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{SHORTEST},}}"), F.lit(0)))
    words = texts.select(runs.alias("run")).select(F.translate("run", CAPITALS, SMALL).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST)


def stretch_size(length: int) -> int:
    return max(2, math.ceil(length / STRETCHES))


def code_points(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all words in a row, and the words' lengths."""
    flat = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    return flat, np.fromiter(map(len, words), np.int64, len(words))


def _running_hashes(letters: np.ndarray) -> np.ndarray:
    """Hashes of the first 0, 1, 2 ... columns of each row."""
    out = np.zeros((len(letters), letters.shape[1] + 1), np.uint64)
    for i in range(letters.shape[1]):
        mixed = (out[:, i] + letters[:, i] + np.uint64(1)) * _FACTOR
        out[:, i + 1] = mixed ^ (mixed >> np.uint64(29))
    return out


def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each word and stretch. ``place`` is the length of the longer word of a pair and
    the stretch's number: a word is compared with others of its length and with longer ones."""
    for batch in batches:
        flat, lengths = code_points(batch.column(0).to_pylist())
        starts = np.cumsum(lengths) - lengths
        for length in np.unique(lengths).tolist():
            rows = np.flatnonzero(lengths == length)
            letters = flat[starts[rows, None] + np.arange(length)].astype(np.uint64)
            before, behind = _running_hashes(letters), _running_hashes(letters[:, ::-1])
            for longer in (length, length + 1):
                size, places, keys = stretch_size(longer), [], []
                for number, start in enumerate(range(0, longer, size)):
                    key = (before[:, start] ^ (behind[:, max(longer - start - size, 0)] >> np.uint64(7))) * _FACTOR
                    places.append(np.full(len(rows), longer * (STRETCHES + 1) + number, np.int32))
                    keys.append(key.view(np.int64))
                found = batch.take(pa.array(np.tile(rows, len(places))))
                columns = [pa.array(np.concatenate(places)), pa.array(np.concatenate(keys)), *found.columns]
                yield pa.RecordBatch.from_arrays(columns, ["place", "key", "word", "n"])


def _aligned(flat: np.ndarray, first: np.ndarray, begins: np.ndarray, ends: np.ndarray, width: int) -> np.ndarray:
    """A row of ``width`` code points from each place ``first``, zero outside the row's word."""
    at = first[:, None] + np.arange(width)
    inside = (at >= begins[:, None]) & (at < ends[:, None])
    return np.where(inside, flat[np.clip(at, 0, len(flat) - 1)], 0)


def single_edits(words: list[str], group: np.ndarray, side: np.ndarray, place: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of near words with the same ``group``, which has adjacent rows.

    Each pair comes once: in the place of its own length and first difference. In a tile that
    joins two blocks, only words of different sides are compared.
    """
    longer, number = divmod(place, STRETCHES + 1)
    size = stretch_size(longer)
    flat, lengths = code_points(words)
    ends = np.cumsum(lengths)
    begins = ends - lengths
    left = _aligned(flat, begins, begins, ends, longer)
    right = _aligned(flat, ends - longer, begins, ends, longer)[:, ::-1]
    largest = int(np.bincount(group - group[0]).max())
    found: list[tuple[np.ndarray, np.ndarray]] = []
    rows = np.arange(len(words))
    for apart in range(1, largest):
        rows = rows[rows + apart < len(words)]
        rows = rows[group[rows] == group[rows + apart]]
        one = rows[(side[rows] == WHOLE) | (side[rows] != side[rows + apart])]
        other = one + apart
        fits = np.maximum(lengths[one], lengths[other]) == longer
        one, other = one[fits], other[fits]
        # The first column that differs; words are distinct, so there is one.
        prefix = np.argmax(left[one] != left[other], axis=1)
        suffix = np.argmax(right[one] != right[other], axis=1)
        near = (prefix + suffix >= longer - 1) & (prefix // size == number)
        if near.any():
            found.append((one[near], other[near]))
    if not found:
        return rows[:0], rows[:0]
    return tuple(np.concatenate(side) for side in zip(*found, strict=True))


def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words, each pair in both directions, from rows sorted by place, key and tile."""
    rest: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        rest = pa.concat_tables([rest, table]) if rest is not None else table
        group = _groups(rest)
        whole = int(np.searchsorted(group, group[-1])) if len(group) else 0
        if whole:
            yield from _near_rows(rest.slice(0, whole), group[:whole])
            rest = rest.slice(whole)
    if rest is not None and rest.num_rows:
        yield from _near_rows(rest, _groups(rest))


def _groups(table: pa.Table) -> np.ndarray:
    """The number of each row's tile, counted from 0."""
    columns = [np.asarray(table[name]) for name in ("place", "key", "tile")]
    new = np.zeros(table.num_rows, bool)
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return np.cumsum(new)


def _near_rows(table: pa.Table, group: np.ndarray) -> Iterator[pa.RecordBatch]:
    shared = np.bincount(group - group[0])[group - group[0]] > 1
    table, group = table.filter(pa.array(shared)), group[shared]
    places = np.asarray(table["place"])
    for place in np.unique(places).tolist():
        start, end = np.searchsorted(places, [place, place + 1])
        part = table.slice(start, end - start).combine_chunks()
        one, other = single_edits(part["word"].to_pylist(), group[start:end], np.asarray(part["side"]), place)
        if len(one):
            words, near = pa.array(np.append(one, other)), pa.array(np.append(other, one))
            found = [part["word"].take(words), part["word"].take(near), part["n"].take(near)]
            yield from pa.Table.from_arrays(found, ["word", "near", "near_n"]).combine_chunks().to_batches()


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of near words, in both directions: ``word``, ``near`` and its number ``near_n``.

    ``words`` holds each word once, with its number ``n``.
    """
    keyed = words.select("word", "n").mapInArrow(add_keys, KEYED)
    large = stored(keyed.groupBy("key").agg(F.count("*").alias("members")).where(F.col("members") > BLOCK), "large-keys")
    blocks = F.coalesce(F.ceil(F.col("members") / BLOCK), F.lit(1)).cast("int")
    dealt = keyed.join(large, "key", "left").withColumn("blocks", blocks)
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"))
    own, others = F.col("block"), F.sequence(F.lit(0), F.col("blocks") - 1)

    def tile(other: Column) -> Column:
        side = F.when(own == other, WHOLE).otherwise((own > other).cast("int"))
        return F.struct((F.least(own, other) * F.col("blocks") + F.greatest(own, other)).alias("tile"), side.alias("side"))

    tiled = dealt.select("place", "key", F.inline(F.transform(others, tile)), "word", "n")
    return tiled.repartition("key", "tile").sortWithinPartitions("place", "key", "tile").mapInArrow(compare_tiles, NEAR)


def group_variants(texts: DataFrame) -> DataFrame:
    """Every word of the texts with its near words, form and root.

    Columns: ``word``; ``form``, its most frequent near word (of equal ones the first in
    code-point order) if that is ``RATIO`` times as frequent, else null; ``root``, the last word
    reached by following forms, itself without one; ``n``; ``n_near``; ``form_n``. Null and empty
    texts have no words, and other columns are ignored.
    """
    words = stored(count_words(texts), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("word"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    frequent = -F.col("best.less") >= RATIO * F.col("n")
    found = words.join(near, "word", "left").select(
        "word",
        F.when(frequent, F.col("best.word")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, -F.col("best.less")).alias("form_n"),
    )
    found = stored(found, "word-forms")
    # A form is RATIO times as frequent as its word, which bounds the length of chains. Each join
    # follows twice as many steps as the one before.
    most = found.agg(F.max("n")).first()[0] or LEAST
    steps = math.ceil(math.log(most / LEAST, RATIO)) + 1
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps))):
        further = roots.select(F.col("word").alias("via"), F.col("root").alias("end"))
        roots = roots.join(further, F.col("root") == F.col("via"), "left").select("word", F.coalesce("end", "root").alias("root"))
    roots = found.join(roots, "word", "left")
    return roots.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
