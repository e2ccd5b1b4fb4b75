"""Remove byte strings that an earlier document already has, found among sorted suffixes.

Every position of a text begins a suffix, and a string of ``length`` bytes repeats where two
suffixes share so long a prefix. Sorting all suffixes at once would take many times the
corpus, so the work goes block by block, as in suffix sorting with a synchronizing set (Kempa
and Kociumaka, "String synchronizing sets", 2019):

1. A few positions are the sample. The bytes around a position alone decide whether it is taken,
   so equal strings have a sampled position at the same place. Ranking the samples by their next
   bytes shows which of them several documents share, so most suffixes are settled without being
   sorted.
2. The others go to buckets by their sample, equal prefixes to the same one. Each task goes through
   its buckets in order, some megabytes at a time, and finds for each string the first document
   that has it. Between two steps it only holds the distinct strings of one bucket.

Consecutive suffixes of one bucket travel as one piece of text, and a task sends a string that
several of its documents share only once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes that a sample is ranked by. Of those inside a suffix's prefix, the sample with the least
#: hash names its bucket.
ANCHOR = 20
#: Bits of the map of shared samples that every executor gets, 32 MB; more of them than it tells
#: apart only send more suffixes to be sorted.
MAP_BITS = 28
#: Text that a task looks at together; a longer document is looked at alone.
CHUNK_BYTES = 2_000_000
_ROOT = 0x9E3779B97F4A7C15 | 1
_CODES = np.random.default_rng(31).integers(1, 2**63, 256, dtype=np.uint64)


class _Hasher:
    """64-bit hashes of all substrings of one length, by sums over powers."""

    def __init__(self) -> None:
        self.powers = self.inverse = np.ones(1, np.uint64)

    def of(self, text: np.ndarray, length: int) -> np.ndarray:
        """The hash of ``text[i : i + length]`` for every i."""
        if len(text) < length:
            return np.zeros(0, np.uint64)
        if len(self.powers) < len(text):
            back = pow(_ROOT, -1, 2**64)
            steps = np.full(max(len(text), CHUNK_BYTES) + 1, _ROOT, np.uint64)
            steps[0] = 1
            self.powers = np.cumprod(steps)
            steps[1:] = back
            self.inverse = np.cumprod(steps)
        sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(_CODES[text] * self.powers[: len(text)], out=sums[1:])
        mixed = (sums[length:] - sums[:-length]) * self.inverse[: len(text) - length + 1]
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xBF58476D1CE4E5B9)
        return mixed ^ (mixed >> np.uint64(29))


class _Chunk:
    """Some documents' texts joined, with the position in its document and the document of each byte."""

    def __init__(self, rows: list[tuple]) -> None:
        self.keys = [r[:2] for r in rows]
        self.data = b"".join(r[2] for r in rows)
        self.text = np.frombuffer(self.data, np.uint8)
        sizes = np.array([len(r[2]) for r in rows], np.int32)
        self.starts = (np.cumsum(sizes) - sizes).astype(np.int32)
        self.owner = np.repeat(np.arange(len(rows), dtype=np.int32), sizes)
        self.place = np.arange(len(self.text), dtype=np.int32) - self.starts[self.owner]
        self.left = sizes[self.owner] - self.place  # bytes up to the document's end

    def suffixes(self, hasher: _Hasher, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions with ``length`` bytes up to their document's end, and the hash of the sample of each."""
        at = np.flatnonzero(self.left >= length)
        return at, _least_of_next(hasher.of(self.text, ANCHOR), length - ANCHOR + 1)[at]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Chunk]:
    """Documents in the order of their ids, a few megabytes at a time."""
    for batch in batches:
        rows, size = [], 0
        columns = (batch.column(c).to_pylist() for c in ("doc_id", "text_id"))
        for doc_id, text_id, text in zip(*columns, batch.column("text"), strict=True):
            rows.append((doc_id, text_id, (text.as_py() or "").encode()))
            size += len(rows[-1][2])
            if size >= CHUNK_BYTES:
                yield _Chunk(sorted(rows, key=_order))
                rows, size = [], 0
        if rows:
            yield _Chunk(sorted(rows, key=_order))


def _order(row: tuple) -> int:
    """Documents without an id follow all others."""
    return 2**63 - 1 if row[0] is None else row[0]


def _spread(samples: np.ndarray) -> np.ndarray:
    """Other hashes of the samples, as the least of several are small."""
    return (samples ^ (samples >> np.uint64(32))) * np.uint64(_ROOT)


def _shared_samples(documents: DataFrame, length: int) -> np.ndarray:
    """A map of the samples that more than one document has, by the high bits of their hashes."""
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Buckets of about 16 MB of samples.
    bits = min(MAP_BITS - 3, max(6, math.ceil(math.log2(total / 2**26 + 1))))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = _Hasher()
        for chunk in _chunks(batches):
            if len(chunk.text) < length:
                continue
            at, samples = chunk.suffixes(hasher, length)
            first, _ = _runs(np.arange(len(at)), samples, chunk.owner[at])
            found, owner = _spread(samples[first]), chunk.owner[at[first]]
            order = np.lexsort((owner, found))
            found, owner = found[order], owner[order]
            # A document's own repeats don't count.
            found = found[np.append(True, (np.diff(found) != 0) | (np.diff(owner) != 0))[: len(found)]]
            filled, starts = np.unique(found >> np.uint64(64 - bits), return_index=True)
            # The bucket tells the top bits, and 32 more tell its strings apart. Sorted ones have
            # small steps, which the shuffle compresses once equal bytes lie together.
            rest = (found << np.uint64(bits) >> np.uint64(32)).astype("<u4")
            parts = [np.diff(rest[a:b], prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes() for a, b in pairwise([*starts, len(found)])]
            yield pa.RecordBatch.from_arrays([pa.array(filled.astype(np.int32)), pa.array(parts, pa.binary())], ["bucket", "samples"])

    def rank(bucket: pa.Table) -> pa.Table:
        steps = [np.frombuffer(p, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel() for p in bucket.column("samples").to_pylist()]
        ranked = np.sort(np.concatenate([np.cumsum(x, dtype=np.uint32) for x in steps]))
        again = ranked[1:][ranked[1:] == ranked[:-1]]
        marks = np.zeros(2 ** (MAP_BITS - bits), bool)
        marks[again >> np.uint32(32 - (MAP_BITS - bits))] = True
        return pa.table({"bucket": bucket.column("bucket")[:1], "marks": pa.array([np.packbits(marks).tobytes()], pa.binary())})

    found = documents.mapInArrow(sample, "bucket int, samples binary").groupBy("bucket").applyInArrow(rank, "bucket int, marks binary")
    marks = np.zeros((2**bits, 2 ** (MAP_BITS - bits - 3)), np.uint8)
    for row in found.toLocalIterator():
        marks[row["bucket"]] = np.frombuffer(row["marks"], np.uint8)
    return marks.ravel()


def _least_of_next(values: np.ndarray, count: int) -> np.ndarray:
    """The least of each value and those after it, ``count`` in all."""
    reach = 1
    while 2 * reach <= count:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (count - reach)], values[count - reach :]) if count > reach else values


def _runs(positions: np.ndarray, *same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of consecutive positions that agree in ``same``."""
    if not len(positions):
        return positions, positions
    breaks = np.diff(positions) != 1
    for values in same:
        breaks |= values[1:] != values[:-1]
    at = np.flatnonzero(breaks)
    return positions[np.append(0, at + 1)], positions[np.append(at, len(positions) - 1)]


#: Short fields, as they are a good part of what is shuffled. A piece's size is that of its text.
PIECE = "bucket int, doc_id long, text_id int, start long, size long, piece binary"


def _pieces(keys: pa.RecordBatch, row: np.ndarray, start: np.ndarray, size: np.ndarray | None, bucket: np.ndarray, piece: pa.Array | None = None) -> pa.RecordBatch:
    """Runs of the documents that ``row`` names in ``keys``; those without a text are settled."""
    row = pa.array(row)
    columns = [pa.array(bucket.astype(np.int32)), keys.column("doc_id").take(row), keys.column("text_id").take(row), pa.array(start.astype(np.int64))]
    columns += [pa.nulls(len(row), pa.int64()) if size is None else pa.array(size.astype(np.int64))]
    columns += [pa.nulls(len(row), pa.binary()) if piece is None else piece]
    return pa.RecordBatch.from_arrays(columns, ["bucket", "doc_id", "text_id", "start", "size", "piece"])


def _slices(text: np.ndarray, start: np.ndarray, size: np.ndarray) -> pa.Array:
    """``text[start : start + size]`` for each start; slices may overlap."""
    ends = np.append(0, np.cumsum(size))
    data = text[np.arange(ends[-1]) + np.repeat(start - ends[:-1], size)]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)]).cast(pa.binary())


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
    """Settled runs, and the other pieces in their order, some megabytes at a time."""
    for batch in batches:
        settled = pc.is_null(batch.column("piece"))
        done, batch = batch.filter(settled), batch.filter(pc.invert(settled))
        ends = np.cumsum(pc.binary_length(batch.column("piece")).to_numpy(zero_copy_only=False)) // CHUNK_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1), batch.num_rows]
        for a, b in pairwise(cuts):
            yield done, batch.slice(a, b - a)
            done = done.slice(0, 0)


def _earlier(strings: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether a smaller id has the same string, and the place of each string's least id."""
    order = np.lexsort((ids, strings))
    first = np.flatnonzero(np.diff(strings[order], prepend=~strings[order[:1]]) != 0)
    again = np.zeros(len(strings), bool)
    again[order] = ids[order] > np.repeat(ids[order[first]], np.diff(np.append(first, len(order))))
    return again, order[first]


def repeated_runs(documents: DataFrame, length: int = 50) -> DataFrame:
    """Bytes of each document that a string of ``length`` bytes in an earlier one covers.

    ``documents`` has doc_id, text_id (int) and text. Returns doc_id, text_id, start and size of runs,
    which may overlap. Earlier is a smaller doc_id; documents without one come last.
    """
    if length < ANCHOR:
        raise ValueError(f"length must be at least {ANCHOR}")
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(_shared_samples(documents, length))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, marks = _Hasher(), shared.value
        for chunk in _chunks(batches):
            if len(chunk.text) < length:
                continue
            at, samples = chunk.suffixes(hasher, length)
            high = (_spread(samples) >> np.uint64(64 - MAP_BITS)).astype(np.int64)
            kept = marks[high >> 3] >> (7 - (high & 7)) & 1 > 0
            at, buckets = at[kept], _spread(samples[kept]) >> np.uint64(32)
            owner = chunk.owner[at]
            doc_ids, text_ids = zip(*chunk.keys, strict=True)
            keys = pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.array(text_ids, pa.int32())], ["doc_id", "text_id"])
            # All but the first document's strings are settled here.
            settled, _ = _earlier(hasher.of(chunk.text, length)[at], np.array([_order(k) for k in chunk.keys])[owner])
            a, b = _runs(at[settled], owner[settled])
            yield _pieces(keys, chunk.owner[a], chunk.place[a], b - a + length, a)
            a, b = _runs(at[~settled], owner[~settled], buckets[~settled])
            texts = _slices(chunk.text, a, b - a + length)
            yield _pieces(keys, chunk.owner[a], chunk.place[a], None, buckets[np.searchsorted(at, a)], texts)

    def sort_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = _Hasher()
        # Strings of the bucket that isn't over yet, each once, and the first document of each.
        open_bucket, known, known_ids = None, np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for settled, pieces in _blocks(batches):
            yield settled
            if not pieces.num_rows:
                continue
            buckets, places = (pieces.column(c).to_numpy() for c in ("bucket", "start"))
            doc_ids = pieces.column("doc_id").fill_null(_order((None,))).to_numpy()
            if buckets[0] != open_bucket:
                known, known_ids = known[:0], known_ids[:0]
            sizes = pc.binary_length(pieces.column("piece")).to_numpy().astype(np.int64)
            text = np.frombuffer(b"".join(pieces.column("piece").to_pylist()), np.uint8)
            piece = np.repeat(np.arange(len(sizes)), sizes)
            inside = np.arange(len(piece)) - (np.cumsum(sizes) - sizes)[piece]
            at = np.flatnonzero(inside <= sizes[piece] - length)
            piece, inside = piece[at], inside[at]
            strings = np.append(known, hasher.of(text, length)[at])
            ids = np.append(known_ids, doc_ids[piece])
            again, first = _earlier(strings, ids)
            repeats = np.flatnonzero(again[len(known) :])
            a, b = _runs(repeats, piece[repeats])
            yield _pieces(pieces, piece[a], places[piece[a]] + inside[a], b - a + length, a)
            last = np.append(np.full(len(known), buckets[0] == buckets[-1]), (buckets == buckets[-1])[piece])
            kept = first[last[first]]
            open_bucket, known, known_ids = buckets[-1], strings[kept], ids[kept]

    # Runs that are settled already are spread over the buckets and pass through.
    # Within a bucket, documents come in order, so that a string's first one is met first.
    cuts = documents.mapInArrow(cut, PIECE).repartition("bucket").sortWithinPartitions("bucket", F.col("doc_id").asc_nulls_last())
    return cuts.mapInArrow(sort_buckets, PIECE).select("doc_id", "text_id", "start", "size")


def remove_repeats(documents: DataFrame, length: int = 50) -> DataFrame:
    """Remove from each text every byte that an earlier document's string of ``length`` covers.

    Returns doc_id, kept (the remaining bytes), n_bytes, n_removed and n_spans (maximal removed
    runs). Texts are UTF-8 bytes, null ones empty; strings are judged on the texts as given and
    never cross documents. Documents with the same id don't count as earlier than each other,
    and other columns are left out.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("text_id", F.hash("text", F.isnull("doc_id")))
    # A key without nulls lets the join take the runs as they were grouped.
    key = F.coalesce("doc_id", F.lit(0)).alias("key")
    found = repeated_runs(texts, length).select(key, "text_id", "start", "size").groupBy("key", "text_id")
    runs = found.agg(F.array_sort(F.collect_list(F.struct("start", "size"))).alias("runs"))
    joined = texts.select("*", key).join(runs, ["key", "text_id"], "left").select("doc_id", "text", "runs")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, runs in zip(batch.column("text"), batch.column("runs").to_pylist(), strict=True):
                data, kept, end, spans = text.as_py().encode(), [], 0, 0
                for run in runs or []:
                    if run["start"] > end or not spans:
                        kept.append(data[end : run["start"]])
                        spans += 1
                    end = max(end, run["start"] + run["size"])
                kept.append(data[end:])
                rest = b"".join(kept)
                out.append((rest, len(data), len(data) - len(rest), spans))
            columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), [pa.binary()] + [pa.int64()] * 3, strict=True)] if out else None
            if columns:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return joined.mapInArrow(remove, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
