"""Pack documents into training sequences along a space-filling curve.

Each document's token counts are hashed to a vector and projected to a few dimensions; its
place on the Hilbert curve through that space is its sort key. Documents sorted by it lie
next to similar ones, and sequences are filled from one end of the curve to the other.
Every range of the curve is packed by its own task. Documents are cut where a sequence is
full, and the rest of a range is cut into sequences of a power of two, so none needs padding.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adlens.llm.storage import stored

DIMENSIONS = 3
BITS = 16  # of each dimension in the key
#: Words whose ids a worker remembers; longer words are looked up each time.
KNOWN_WORDS = 450_000
KNOWN_LENGTH = 64
SIGNS = "!\"#$%&()*+,-./:;=?@[\\]^_`{|}~"


def hilbert_key(points: np.ndarray, bits: int) -> np.ndarray:
    """Place of each point (a row of integers below ``2**bits``) on the Hilbert curve.

    Skilling, "Programming the Hilbert curve" (2004), for many points at once.
    """
    axes = [points[:, i].astype(np.int64) for i in range(points.shape[1])]
    for low in (2**b - 1 for b in range(bits - 1, 0, -1)):
        for i in range(len(axes)):
            high = axes[i] & (low + 1) > 0
            swap = np.where(high, 0, (axes[0] ^ axes[i]) & low)
            axes[0] = axes[0] ^ np.where(high, low, swap)
            if i:
                axes[i] = axes[i] ^ swap
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turn = np.zeros(len(points), np.int64)
    for low in (2**b - 1 for b in range(bits - 1, 0, -1)):
        turn ^= np.where(axes[-1] & (low + 1) > 0, low, 0)
    key = np.zeros(len(points), np.int64)
    for b in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | (axis ^ turn) >> b & 1
    return key


class WordIds:
    """Token ids of texts, word by word, for tokenizers that never join words across white space."""

    def __init__(self, tokenizer: str, end_id: int) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 2**16 else "<u4")
        self.code = "H" if self.kind.itemsize == 2 else "I"
        self.end = array(self.code, [end_id]).tobytes()
        self.words: dict[str, bytes] = {}
        self.stems: dict[str, bytes] = {}

    def look_up(self, word: str) -> bytes:
        """The ids of a word. One of small letters a to z is what the model sees of it."""
        if word.isascii() and word.isalpha() and word.islower():
            ids = [t.id for t in self.tokenizer.model.tokenize(word)]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return array(self.code, ids).tobytes()

    def learn(self, words: list[str]) -> None:
        """Look up new words. Signs at the end of a word are tokens of their own: "end," is "end" and ",".

        Not so behind a letter such as "İ", whose small form ends in a mark that joins the sign.
        """
        stems = [w.rstrip(SIGNS) for w in words]
        stems = [s if s[-1:].isalnum() and len(s[-1].lower()) == 1 else w for w, s in zip(words, stems, strict=True)]
        signs = [w[len(s) :] for w, s in zip(words, stems, strict=True)]
        stems = [s.lower() if s.isascii() else s for s in stems]
        self.stems.update((s, self.look_up(s)) for s in {*stems, *signs} - self.stems.keys())
        ids = self.stems.__getitem__
        self.words.update(zip(words, map(bytes.__add__, map(ids, stems), map(ids, signs)), strict=True))
        for stem in {s for s in stems if len(s) > KNOWN_LENGTH}:
            del self.stems[stem]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text and the end id."""
        split = [(t or "").replace("\n", " ").split(" ") for t in texts]
        if len(self.words) > KNOWN_WORDS:
            self.words, self.stems = {}, {}
        new = list(set().union(*split) - self.words.keys())
        self.learn(new)
        known = self.words.__getitem__
        ids = [np.frombuffer(b"".join(map(known, words)) + self.end, self.kind) for words in split]
        for word in (w for w in new if len(w) > KNOWN_LENGTH):
            del self.words[word]
        return ids


def curve_places(documents: list[np.ndarray], projection: np.ndarray) -> np.ndarray:
    """Place on the curve of each document, given by its token ids."""
    points = np.zeros((len(documents), DIMENSIONS))
    for i, ids in enumerate(documents):
        kinds, counts = np.unique(ids, return_counts=True)
        weights = np.log1p(counts)
        points[i] = weights @ projection[kinds % len(projection)] / np.linalg.norm(weights)
    cells = np.clip((points / 8 + 0.5) * 2**BITS, 0, 2**BITS - 1)
    return hilbert_key(cells.astype(np.int64), BITS)


def pack(documents: DataFrame, tokenizer_file: str, length: int = 4096, end_id: int = 2) -> DataFrame:
    """Pack the texts of ``documents`` (doc_id, text) into sequences of ``length`` tokens.

    Returns a row for each piece of a document: doc_id, start (its document's tokens before
    it), length, doc_tokens, sequence_id, offset (its place there) and token_ids (binary,
    little-endian 32-bit). Each text is followed by ``end_id``; a null text is an empty one.
    Sequences hold ``length`` tokens, or a smaller power of two at the end of a range of the
    curve. Repeated rows are packed each, and other columns are left out. ``length`` must be
    a power of two. The tokenizer must lower-case texts, split them at spaces and line ends, and
    make each sign behind a word a token of its own; with another one the ids would be wrong.
    """
    if length < 1 or length & (length - 1):
        raise ValueError("length must be a power of two")
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    projection = np.random.default_rng(0).standard_normal((2**14, DIMENSIONS))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(tokenizer, end_id)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = words.encode(part.column("text").to_pylist())
                places = pa.array(curve_places(ids, projection))
                packed = pa.array([x.tobytes() for x in ids], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), places, packed], ["doc_id", "place", "ids"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = WordIds(tokenizer, end_id).kind
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"]
        types = [pa.int64()] * 6 + [pa.binary()]
        sequence, held = TaskContext.get().partitionId() << 40, 0
        waiting: list[tuple] = []  # pieces of the open sequence

        def piece(doc_id: int | None, start: int, ids: np.ndarray, total: int, offset: int) -> tuple:
            return doc_id, start, len(ids), total, sequence, offset, ids.astype("<u4").tobytes()

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows, strict=True) if rows else [[]] * 7
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        for batch in batches:
            done: list[tuple] = []
            for doc_id, raw in zip(batch.column("doc_id").to_pylist(), batch.column("ids"), strict=True):
                ids, start = np.frombuffer(raw.as_buffer(), kind), 0
                while start < len(ids):
                    cut = ids[start : start + length - held]
                    waiting.append((doc_id, start, cut, len(ids), held))
                    start, held = start + len(cut), held + len(cut)
                    if held == length:
                        done += [piece(*x) for x in waiting]
                        waiting, held, sequence = [], 0, sequence + 1
                if len(done) > 2000:
                    yield batch_of(done)
                    done = []
            # The open sequence must not keep the batch's memory.
            waiting = [(a, b, ids.copy(), c, d) for a, b, ids, c, d in waiting]
            yield batch_of(done)
        rest: list[tuple] = []
        size = used = 0
        for doc_id, start, ids, total, _ in waiting:
            while len(ids):
                size = size or 1 << (held.bit_length() - 1)
                cut, ids = ids[: size - used], ids[size - used :]
                rest.append(piece(doc_id, start, cut, total, used))
                start, used = start + len(cut), used + len(cut)
                if used == size:
                    held, size, used, sequence = held - size, 0, 0, sequence + 1
        yield batch_of(rest)

    encoded = documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, place long, ids binary")
    # Equal documents have equal places; the id lets their group be cut into several ranges.
    along = stored(encoded, "curve-packing").repartitionByRange("place", "doc_id").sortWithinPartitions("place", "doc_id", "ids")
    return along.mapInArrow(
        fill, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"
    )
