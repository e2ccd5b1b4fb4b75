"""Document fingerprints by consistent weighted sampling.

A text is a bag of words, each weighted by how often it occurs. For each of ``SAMPLES``
draws every word gets, from hashes of itself, two gamma variates and a uniform offset, and
the word with the least value is the sample, together with the quantised weight at which it
was drawn (Ioffe, "Improved consistent sampling, weighted minhash and L1 sketching", 2010).
Two texts have an equal sample with a chance equal to their generalised Jaccard similarity:
the sum of the lesser weights of all words over the sum of the greater.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from adlens.llm.word_hashes import WordHashes

SAMPLES = 64
#: Bits that name a draw's sample; six hexadecimal digits.
SAMPLE_BITS = 24
#: Words whose draws are made at once, so that they fit a processor's cache.
BLOCK = 256
_SEEDS = np.arange(1, SAMPLES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def _mix(bits: np.ndarray) -> np.ndarray:
    """Other random bits from given ones."""
    bits = (bits ^ (bits >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return bits ^ (bits >> np.uint64(32))


def _uniform(bits: np.ndarray, width: int) -> np.ndarray:
    """Numbers between 0 and 1, both excluded, of ``width`` bits each; up to 23 are exact."""
    return (bits.astype(np.int32).astype(np.float32) + np.float32(0.5)) * np.float32(0.5**width)


def _gamma(bits: np.ndarray) -> np.ndarray:
    """Gamma variates of shape 2, from the 46 high bits: minus the logarithm of a product of two uniform numbers."""
    return -np.log(_uniform(bits >> np.uint64(41), 23) * _uniform(bits >> np.uint64(18) & np.uint64(2**23 - 1), 23))


def samples(text: str, hashes: WordHashes) -> np.ndarray:
    """The samples of a text. Words are in lower case; a text without any has one empty word."""
    words, counts = np.unique(hashes.of(text.lower().encode().split() or [b""]), return_counts=True)
    log_weights = np.log(counts).astype(np.float32)
    least, found = np.full(SAMPLES, np.inf, np.float32), np.zeros(SAMPLES, np.uint64)
    for begin in range(0, len(words), BLOCK):
        word = words[begin : begin + BLOCK]
        first = _mix(word[:, None] + _SEEDS)
        second = _mix(first + _SEEDS)
        r, c = _gamma(first), _gamma(second)
        offset = _uniform(second & np.uint64(2**18 - 1), 18)
        level = np.floor(log_weights[begin : begin + BLOCK, None] / r + offset)
        value = np.log(c) - r * (level - offset + 1)
        at = value.argmin(axis=0), np.arange(SAMPLES)
        named = _mix(word[at[0]] + level[at].astype(np.uint64)) >> np.uint64(64 - SAMPLE_BITS)
        found = np.where(value[at] < least, named, found)
        least = np.minimum(value[at], least)
    return found


def fingerprint(found: np.ndarray) -> str:
    """Samples as text, six hexadecimal digits each."""
    return found.astype(">u4").view(np.uint8).reshape(-1, 4)[:, 1:].tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal samples, an estimate of the texts' generalised Jaccard similarity."""
    return float(np.mean(a == b))


def fingerprint_texts(documents: DataFrame) -> DataFrame:
    """Add the ``fingerprint`` of the column ``text`` to each document.

    Equal texts have equal fingerprints; a null text is an empty one. Nothing is shuffled.
    """
    kept = documents.drop("fingerprint")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            found = [fingerprint(samples(t.as_py() or "", hashes)) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string())], [*batch.schema.names, "fingerprint"])

    return kept.mapInArrow(add, StructType([*kept.schema.fields]).add("fingerprint", StringType()))


def _ranges(documents: DataFrame, ranges: int) -> DataFrame:
    """Documents in ranges of ascending ``doc_id``, each range with the next one's first document.

    The visiting document has ``visits`` set and comes last in its range; the first of all visits
    the last range. ``ranges`` bounds the ids that are gathered on the driver.
    """
    key = F.coalesce("doc_id", F.lit(-(2**63)))
    shares = [i / ranges for i in range(ranges)]
    bounds = documents.select(key.alias("k")).agg(F.min("k"), F.percentile_approx("k", shares, 100 * ranges)).first()
    if bounds[0] is None:
        return documents.select("doc_id", "text", F.lit(0).alias("range"), F.lit(False).alias("visits"))
    # Each bound is the id of some document, so the first document of a range is known by its id.
    starts = sorted({bounds[0], *bounds[1]})
    groups = [starts[i : i + 32] for i in range(0, len(starts), 32)]

    def literal(values: list[int]) -> Column:
        return F.array(*[F.lit(v).cast("long") for v in values])

    def reached(values: Column) -> Column:
        return F.size(F.filter(values, lambda v: v <= F.col("_key")))

    group = reached(literal([g[0] for g in groups])) - 1
    within = reached(F.element_at(F.array(*map(literal, groups)), group + 1)) - 1
    placed = documents.select("doc_id", "text", key.alias("_key")).withColumn("range", group * 32 + within)
    is_first = F.element_at(F.flatten(F.array(*map(literal, groups))), F.col("range") + 1) == F.col("_key")
    before = F.pmod(F.col("range") - 1, F.lit(len(starts)))
    own = F.struct(F.col("range"), F.lit(False).alias("visits"))
    visit = F.struct(before.alias("range"), F.lit(True).alias("visits"))
    return placed.select("doc_id", "text", F.inline(F.when(is_first, F.array(own, visit)).otherwise(F.array(own))))


EDITS = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def fingerprint_edits(documents: DataFrame, ranges: int = 256) -> DataFrame:
    """Fingerprint every text, and the text with its last quarter replaced by the next one's start.

    The next document follows by ascending doc_id; the first follows the last. Returns doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next: the
    likeness of the text's fingerprint to that of the edited text and of the next document. A
    null text is an empty one. Repeated ids follow each other by their texts, and other columns
    are left out. One shuffle brings neighbours together.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    following = "lead(text) over (partition by range order by visits, doc_id, text_order)"
    ranged = _ranges(texts, ranges).withColumn("text_order", F.xxhash64("text")).withColumn("next_text", F.expr(following))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, next_text, next_samples = WordHashes(), None, None
        for batch in batches:
            rows = []
            for doc_id, text, following in zip(*(batch.column(c) for c in ("doc_id", "text", "next_text")), strict=True):
                text = text.as_py()
                own = next_samples if text == next_text else samples(text, hashes)
                next_text = following.as_py()
                next_samples = own if text == next_text else samples(next_text, hashes)
                cut = len(text) // 4
                edited = text[: len(text) - cut] + next_text[:cut]
                changed = samples(edited, hashes)
                digest = hashlib.sha256(edited.encode()).hexdigest()
                near = likeness(own, changed), likeness(own, next_samples)
                rows.append((doc_id.as_py(), len(text), digest, fingerprint(own), fingerprint(changed), *near))
            if rows:
                types = [pa.int64()] * 2 + [pa.string()] * 3 + [pa.float64()] * 2
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in EDITS.split(", ")])

    return ranged.where("not visits").select("doc_id", "text", "next_text").mapInArrow(compare, EDITS)
