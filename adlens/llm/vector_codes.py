"""Compress vectors to short codes: one codebook entry for each part of a vector.

A vector's components become integers, and the vector is cut into parts. Each part position has
a codebook, fitted by rounds of k-means. A code holds the number of the nearest entry for each
part, so 64 numbers shrink to 8 bytes.

The nearest entry is found without comparing a part with all entries. Along each dimension the
entries' coordinates are sorted, and each place in that order carries a bit mask of the entries
before it. One good entry gives a first radius. Along each dimension the entries within that
radius are a range of the order: the masks at its two ends, one taken from the other. The masks
of all dimensions, joined by AND, leave the entries in a box around the part. The nearest entry
always is among them, and only these are measured.

Vectors that are null or hold a null or non-finite component are left out. Components count up
to a bound beyond which squared distances would not fit in 64 bits (for 64 components, 32,768).
Where lengths differ, the length of the vector with the least id holds; others get a null code
and error. Parts differ in length by one where the length can't be divided. Rows without an id
come last when codebooks start. With fewer vectors than entries, each of them is an entry.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.storage import stored

PARTS = 8
#: Entries of a codebook; a mask of 64 bits can hold no more than 64.
ENTRIES = 16
ROUNDS = 6
SCALE = 4096


class SortedEntries:
    """The entries for one part, sorted along each dimension, with a mask for each place."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.order = np.argsort(entries, axis=0, kind="stable").T
        self.coordinates = np.take_along_axis(entries.T, self.order, axis=1)
        bits = np.uint64(1) << self.order.astype(np.uint64)
        none = np.zeros((len(bits), 1), np.uint64)
        self.masks = np.hstack([none, np.bitwise_or.accumulate(bits, axis=1)])
        self.widest = int(np.argmax(np.ptp(entries, axis=0))) if entries.size else 0

    def distance(self, parts: np.ndarray, entry: np.ndarray | int) -> np.ndarray:
        return ((parts - self.entries[entry]) ** 2).sum(axis=1)

    def nearby(self, parts: np.ndarray) -> np.ndarray:
        """For each part, the mask of the entries that can be its nearest."""
        place = np.searchsorted(self.coordinates[self.widest], parts[:, self.widest])
        guess = self.order[self.widest][np.minimum(place, len(self.entries) - 1)]
        radius = np.sqrt(self.distance(parts, guess)).astype(np.int64) + 1
        mask = np.full(len(parts), ~np.uint64(0))
        for dimension, (coordinates, masks) in enumerate(zip(self.coordinates, self.masks, strict=True)):
            at = parts[:, dimension]
            first = np.searchsorted(coordinates, at - radius, "left")
            last = np.searchsorted(coordinates, at + radius, "right")
            mask &= masks[last] & ~masks[first]
        return mask

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each part, of equal ones the first, and its squared distance."""
        code = np.zeros(len(parts), np.int64)
        if not parts.size:
            return code, code.copy()
        mask, least = self.nearby(parts), np.full(len(parts), np.iinfo(np.int64).max)
        for entry in range(len(self.entries)):
            rows = np.flatnonzero(mask >> np.uint64(entry) & np.uint64(1))
            distance = self.distance(parts[rows], entry)
            nearer = distance < least[rows]
            code[rows[nearer]], least[rows[nearer]] = entry, distance[nearer]
        return code, least


@dataclass(frozen=True)
class Codebooks:
    """The codebooks of all parts: row e of ``entries`` joins entry e of each of them."""

    entries: np.ndarray
    parts: int = PARTS

    def cuts(self) -> list[slice]:
        length = self.entries.shape[1]
        return [slice(length * p // self.parts, length * (p + 1) // self.parts) for p in range(self.parts)]

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes (a row for each vector) and squared distances, summed over the parts."""
        found = [SortedEntries(self.entries[:, cut]).nearest(vectors[:, cut]) for cut in self.cuts()]
        return np.stack([code for code, _ in found], axis=1), sum(distance for _, distance in found)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The vectors that codes stand for."""
        return np.hstack([self.entries[codes[:, p], cut] for p, cut in enumerate(self.cuts())])

    def digest(self) -> str:
        """SHA-256 of all components in decimal, by part, entry and position."""
        numbers = (str(x) for cut in self.cuts() for entry in self.entries[:, cut].tolist() for x in entry)
        return hashlib.sha256(",".join(numbers).encode()).hexdigest()


def whole_numbers(column: pa.Array, length: int) -> np.ndarray:
    """Vectors of an Arrow column as integers, a row for each."""
    bound = math.isqrt(2**62 // max(length, 1)) // 2
    values = np.asarray(column.flatten(), np.float64).reshape(len(column), length)
    return np.floor(np.clip(values * SCALE, -bound, bound)).astype(np.int64)


def usable(vector: Column) -> Column:
    """Whether a vector and all its components are there and finite."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def train(vectors: DataFrame, key: str, column: str, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks | None:
    """Fit codebooks on all usable vectors; None when there are none.

    They start from the vectors with the least ``key``. Each round, tasks assign their vectors
    and send sums and counts for each entry, whose number doesn't depend on the data.
    """
    if not 0 < entries <= 64:
        raise ValueError("a codebook has 1 to 64 entries")
    kept = vectors.where(usable(F.col(column)))
    first = kept.orderBy(F.col(key).asc_nulls_last(), column).select(column).limit(entries).collect()
    if not first:
        return None
    length = len(first[0][0])
    start = pa.array([r[0] for r in first if len(r[0]) == length], pa.list_(pa.float64()))
    books = Codebooks(whole_numbers(start, length), parts)
    same = kept.where(F.size(column) == length).select(column)
    for _ in range(rounds):
        sums, counts = _sums_by_entry(same, books)
        means = books.entries.copy()
        for part, cut in enumerate(books.cuts()):
            used = counts[:, part] > 0
            means[used, cut] = sums[used, cut] // counts[used, part, None]
        books = Codebooks(means, parts)
    return books


def _sums_by_entry(vectors: DataFrame, books: Codebooks) -> tuple[np.ndarray, np.ndarray]:
    """For each entry the sum of the parts nearest to it, and how many they are."""
    size, length = books.entries.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((size, length), np.int64), np.zeros((size, books.parts), np.int64)
        for batch in batches:
            rows = whole_numbers(batch.column(0), length)
            codes, _ = books.encode(rows)
            for part, cut in enumerate(books.cuts()):
                np.add.at(sums[:, cut], codes[:, part], rows[:, cut])
                counts[:, part] += np.bincount(codes[:, part], minlength=size)
        totals = np.concatenate([sums.ravel(), counts.ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(totals))), pa.array(totals)], ["place", "total"])

    found = vectors.mapInArrow(add, "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
    totals = np.zeros(size * (length + books.parts), np.int64)
    for place, total in found.collect():
        totals[place] = total
    return totals[: size * length].reshape(size, length), totals[size * length :].reshape(size, books.parts)


def encode(vectors: DataFrame, column: str, books: Codebooks | None) -> DataFrame:
    """Add ``code`` (two hexadecimal digits for each part) and ``error`` to all usable vectors.

    ``error`` is the squared distance between the vector and what its code stands for. Columns
    of these names are replaced.
    """
    kept = vectors.where(usable(F.col(column))).drop("code", "error")
    added = {"code": F.lit(None).cast("string"), "error": F.lit(None).cast("long")}
    if books is None:
        return kept.withColumns(added)
    at, length = kept.columns.index(column), books.entries.shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = pc.equal(pc.list_value_length(batch.column(at)), length)
            codes, errors = books.encode(whole_numbers(batch.column(at).filter(fits), length))
            place = pa.array(np.where(np.asarray(fits), np.cumsum(fits) - 1, -1))
            place = pc.if_else(fits, place, None)
            names = pa.array([row.tobytes().hex() for row in codes.astype(np.uint8)], pa.string())
            columns = [*batch.columns, names.take(place), pa.array(errors, pa.int64()).take(place)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "code", "error"])

    return kept.mapInArrow(add, kept.withColumns(added).schema)


def with_group_total(rows: DataFrame, group: str, value: str, name: str, salts: int = 32) -> DataFrame:
    """Add the sum of ``value`` over the rows with the same ``group``, nulls together.

    The few totals are repeated for each salt and joined on it too, so that a group with many
    rows is spread over tasks. A sum that doesn't fit in 64 bits is null.
    """
    totals = rows.groupBy(F.col(group).alias("of")).agg(F.try_sum(value).alias("total"))
    totals = totals.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    salt = F.pmod(F.xxhash64(*rows.columns), F.lit(salts)).cast("int")
    salted = rows.drop(name).select(F.struct("*").alias("row"), F.col(group).alias("group"), salt.alias("salt"))
    same = F.col("group").eqNullSafe(F.col("of")) & (F.col("salt") == F.col("copy"))
    return salted.join(totals, same).select("row.*", F.col("total").alias(name))


def compress(vectors: DataFrame, key: str, column: str) -> tuple[DataFrame, Codebooks | None]:
    """Fit codebooks on ``vectors`` and encode them; returns the encoded rows and the codebooks."""
    rows = stored(vectors.where(usable(F.col(column))), "vectors")
    books = train(rows, key, column)
    return stored(encode(rows, column, books), "vector-codes"), books
