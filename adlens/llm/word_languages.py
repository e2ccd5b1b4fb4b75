"""Label the words of texts by language, also where a text changes language.

A linear-chain conditional random field gives each word a score for each language, from its
letters' n-grams, its first and last letters and a lexicon, and each step from one language to
another a score too. The forward-backward algorithm turns these into the probability of each
language for each word, given the whole text. A text's language is the one with most of its words.

Texts are labelled as a whole, so a text's words all count as its language when the model learns.
It learns about changes from chains in which stretches of different texts follow each other.

A word is a maximal run of letters. Texts that are null or without a letter are "und", with score
0 and no runs; so are all texts if there was nothing to learn from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Bounds of the sample to learn from: languages (the most frequent), texts of each, their length.
LANGUAGES = 100
TEXTS = 120
LONGEST_TEXT = 10_000
#: Weights are found by a feature's hash in a table of this many rows.
BUCKETS = 1 << 17
#: Occurrences, and their least share in one language, that put a word into its lexicon.
LEXICON_LEAST, LEXICON_SHARE = 5, 0.9
#: Words in a stretch when learning, and stretches in a chain.
STRETCH, CHAIN = 25, 20
ROUNDS, STEP, DECAY = 25, 0.3, 1e-6
#: Words between which a chain's probabilities are scaled, and the least score against the best.
SCALED, LEAST_SCORE = 16, -30
#: Code points, and words, that are worked on at a time.
SLICE = 1 << 20
RUNS = "array<struct<lang: string, words: int>>"
_FACTORS = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35, 0x27D4EB2F], np.uint32)


@cache
def _letters() -> np.ndarray:
    """For each code point its lower-case form if it is a letter, else 0."""
    lowered = (chr(c).lower() if chr(c).isalpha() else "\0" for c in range(0x110000))
    return np.fromiter((ord(c[0]) for c in lowered), np.uint32, 0x110000)


def word_begins(text: str) -> np.ndarray:
    """Where the words of a text begin."""
    letters = _letters()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)] > 0
    return np.flatnonzero(letters & ~np.append(False, letters[:-1]))


def _slot(*letters: np.ndarray) -> np.ndarray:
    """The table row of an n-gram."""
    mixed = np.full(len(letters[0]), len(letters), np.uint32)
    for letter, factor in zip(letters, _FACTORS, strict=False):
        mixed = (mixed ^ letter) * factor
    return (mixed ^ (mixed >> np.uint32(15))) & np.uint32(BUCKETS - 1)


@dataclass(frozen=True)
class Features:
    """Features of words: table rows for each letter and for each word, and whole-word hashes."""

    first: np.ndarray  # where each word's letters begin
    letters: list[np.ndarray]
    words: list[np.ndarray]
    hashes: np.ndarray

    @staticmethod
    def of(text: str) -> Features:
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = np.concatenate([[0, 0], _letters()[codes], [0, 0]]).astype(np.uint32)
        at = np.flatnonzero(codes)
        begins, ends = codes[at - 1] == 0, codes[at + 1] == 0
        first = np.flatnonzero(begins)
        before, own, after = codes[at - 1], codes[at], codes[at + 1]
        grams = [_slot(own), _slot(before, own), _slot(before, own, after)]
        head, tail = at[begins], at[ends]
        start = _slot(codes[head], codes[head + 1], codes[head + 2] * (codes[head + 1] > 0), np.uint32(1))
        end = _slot(codes[tail], codes[tail - 1], codes[tail - 2] * (codes[tail - 1] > 0), np.uint32(2))
        place = (np.arange(len(at)) - np.repeat(first, np.diff(np.append(first, len(at))))).astype(np.uint64)
        mixed = (own.astype(np.uint64) + (place << np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(31)
        hashes = np.add.reduceat(mixed * np.uint64(0xBF58476D1CE4E5B9), first) if len(first) else mixed
        return Features(first, grams, [start, end], hashes)


def marginals(scores: np.ndarray, starts: np.ndarray, steps: np.ndarray, initial: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each label for each word, and the expected number of each step.

    ``scores`` holds a row for each word of chains that follow each other; ``starts`` marks their
    first words. All words are one long chain, in which a first word forgets what came before. It
    is cut into blocks that are worked on side by side: the product of a block's step matrices
    tells what reaches the next block.
    """
    count, labels = scores.shape
    size = max(1, int(np.sqrt(count) / 4))
    blocks = -(-count // size)
    best = np.maximum.reduce(list(scores.T))
    own = np.ones((blocks * size, labels))
    own[:count] = np.exp(np.maximum(scores - best[:, None], LEAST_SCORE))
    new = np.ones(blocks * size, bool)
    new[:count] = starts
    own = np.ascontiguousarray(own.reshape(blocks, size, labels).swapaxes(0, 1))
    fresh = [np.flatnonzero(column) for column in new.reshape(blocks, size).T]
    step, begin = np.exp(steps - steps.max()), np.exp(initial - initial.max())

    product = np.tile(np.eye(labels), (blocks, 1, 1))
    for i in range(size):
        sums = product[fresh[i]].sum(axis=2, keepdims=True)
        product = (product.reshape(-1, labels) @ step).reshape(product.shape)
        product[fresh[i]] = sums * begin
        product *= own[i][:, None]
        if i % SCALED == 0:
            product /= product.max(axis=(1, 2), keepdims=True)
    product /= product.max(axis=(1, 2), keepdims=True)
    ahead, behind = np.ones((blocks, labels)), np.ones((blocks, labels))
    for b in range(1, blocks):
        ahead[b] = ahead[b - 1] @ product[b - 1]
        ahead[b] /= ahead[b].max()
        behind[-b - 1] = product[-b] @ behind[-b]
        behind[-b - 1] /= behind[-b - 1].max()

    forward, backward = np.empty_like(own), np.empty_like(own)
    for i in range(size):
        sums = ahead[fresh[i]].sum(axis=1, keepdims=True)
        ahead = ahead @ step
        ahead[fresh[i]] = sums * begin
        ahead *= own[i]
        last = size - 1 - i
        backward[last] = behind
        coming = behind * own[last]
        behind = coming @ step.T
        behind[fresh[last]] = (coming[fresh[last]] @ begin)[:, None]
        if i % SCALED == 0:
            ahead /= ahead.max(axis=1, keepdims=True)
            behind /= behind.max(axis=1, keepdims=True)
        forward[i] = ahead
    forward, backward, own = (x.swapaxes(0, 1).reshape(-1, labels)[:count] for x in (forward, backward, own))
    found, ones = forward * backward, np.ones(labels)
    inner = np.flatnonzero(~starts)
    coming = (own * backward)[inner]
    left = forward[inner - 1]
    left = left / (((left @ step) * coming) @ ones)[:, None]
    return found / (found @ ones)[:, None], step * (left.T @ coming)


@dataclass
class LanguageModel:
    """Weights of the random field and its lexicon (sorted word hashes with their language)."""

    languages: list[str]
    table: np.ndarray
    lexicon: np.ndarray
    lexicon_languages: np.ndarray
    lexicon_weights: np.ndarray
    steps: np.ndarray
    initial: np.ndarray

    def known(self, hashes: np.ndarray) -> np.ndarray:
        """The language in whose lexicon each word is, or one past the last."""
        if not len(self.lexicon):
            return np.full(len(hashes), len(self.languages))
        at = np.minimum(np.searchsorted(self.lexicon, hashes), len(self.lexicon) - 1)
        return np.where(self.lexicon[at] == hashes, self.lexicon_languages[at], len(self.languages))

    def scores(self, words: Features) -> np.ndarray:
        """A score for each word and language."""
        found = self.lexicon_weights[self.known(words.hashes)]
        for weights, scores in zip(self.table, found.T, strict=True):
            scores += np.add.reduceat(sum(weights[slot] for slot in words.letters), words.first)
            scores += sum(weights[slot] for slot in words.words)
        return found

    def label(self, texts: list[str]) -> list[np.ndarray]:
        """For each text the probabilities of each language for each of its words."""
        found, counts = [], []
        for text in texts:
            parts = [self.scores(words) for words in map(Features.of, slices(text)) if len(words.first)]
            counts.append(sum(map(len, parts)))
            found += parts
        if not found:
            return [np.zeros((0, len(self.languages)))] * len(texts)
        ends = np.cumsum(counts)
        starts = np.zeros(ends[-1], bool)
        starts[(ends - counts)[np.array(counts) > 0]] = True
        return np.split(marginals(np.concatenate(found), starts, self.steps, self.initial)[0], ends[:-1])


def slices(text: str) -> Iterator[str]:
    """A text in slices that end between words, so that long texts take little memory at a time."""
    start = 0
    while len(text) - start > SLICE:
        end = start + SLICE
        while end < len(text) and text[end - 1].isalpha() and text[end].isalpha():
            end += 1
        yield text[start:end]
        start = end
    yield text[start:]


def fit(texts: list[str], languages: list[str]) -> LanguageModel | None:
    """Learn from texts in known languages; None if no text has a word."""
    rng = np.random.default_rng(0)
    names = sorted(set(languages))
    own = [Features.of(text) for text in texts]
    hashes = np.concatenate([f.hashes for f in own]) if own else np.zeros(0)
    if not len(hashes):
        return None
    spoken = np.repeat([names.index(name) for name in languages], [len(f.hashes) for f in own])
    distinct, word = np.unique(hashes, return_inverse=True)
    uses = np.zeros((len(distinct), len(names)))
    np.add.at(uses, (word, spoken), 1)
    typical = (uses.sum(axis=1) >= LEXICON_LEAST) & (uses.max(axis=1) >= LEXICON_SHARE * uses.sum(axis=1))

    # Stretches of all texts in random order, joined to chains.
    stretches = []
    for text, name in zip(texts, languages, strict=True):
        begins = word_begins(text)
        cuts = [*begins[::STRETCH], len(text)]
        sizes = [min(STRETCH, len(begins) - i) for i in range(0, len(begins), STRETCH)]
        stretches += [(text[a:b], size, names.index(name)) for a, b, size in zip(cuts, cuts[1:], sizes, strict=False)]
    stretches = [stretches[i] for i in rng.permutation(len(stretches))]
    chains = Features.of(" ".join(text for text, _, _ in stretches))
    sizes = np.array([size for _, size, _ in stretches])
    label = np.repeat([language for _, _, language in stretches], sizes)
    starts = np.zeros(len(label), bool)
    starts[(np.cumsum(sizes) - sizes)[::CHAIN]] = True

    count = len(names)
    model = LanguageModel(
        names,
        np.zeros((count, BUCKETS), np.float32),
        distinct[typical],
        uses.argmax(axis=1)[typical],
        np.zeros((count + 1, count), np.float32),
        np.zeros((count, count)),
        np.zeros(count),
    )
    known = model.known(chains.hashes)
    letter_word = np.repeat(np.arange(len(label)), np.diff(np.append(chains.first, len(chains.letters[0]))))
    slots = np.concatenate([*chains.letters, *chains.words])
    words = np.concatenate([letter_word] * len(chains.letters) + [np.arange(len(label))] * len(chains.words))
    inner = np.flatnonzero(~starts)
    steps = np.zeros((count, count))
    np.add.at(steps, (label[inner - 1], label[inner]), 1)
    weights = [model.table, model.lexicon_weights, model.steps, model.initial]
    squares = [np.full(w.shape, 1e-8, w.dtype) for w in weights]
    truth = np.eye(count)[label]
    for _ in range(ROUNDS):
        found, expected = marginals(model.scores(chains), starts, model.steps, model.initial)
        missing = truth - found
        table = np.stack([np.bincount(slots, own[words], BUCKETS) for own in np.ascontiguousarray(missing.T)])
        lexicon = np.stack([np.bincount(known, missing[:, i], count + 1) for i in range(count)], axis=1)
        for weight, square, change in zip(weights, squares, [table, lexicon, steps - expected, missing[starts].sum(axis=0)], strict=True):
            change = change / len(label) - DECAY * weight
            square += change**2
            weight += STEP * change / np.sqrt(square)
    return model


def train(documents: DataFrame) -> LanguageModel | None:
    """Learn from documents with a ``text`` and a ``lang``; None if they have no words.

    The sample that reaches the driver is bounded by ``LANGUAGES``, ``TEXTS`` and
    ``LONGEST_TEXT``; texts are picked by their hash.
    """
    known = documents.select("text", "lang").where(F.col("lang").isNotNull() & (F.length("text") <= LONGEST_TEXT) & F.col("text").rlike(r"\p{L}"))
    common = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(LANGUAGES)
    names = [r["lang"] for r in common.collect()]
    order = Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
    sample = known.where(F.col("lang").isin(names)).withColumn("place", F.row_number().over(order)).where(F.col("place") <= TEXTS)
    rows = sorted(sample.select("text", "lang").collect())
    return fit([r["text"] for r in rows], [r["lang"] for r in rows])


def label_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``runs`` to each document.

    ``score`` is the mean probability of that language over the words of the text, from 0 to 1.
    ``runs`` tells how many words in a row have which language. Columns of these names are
    replaced.
    """
    names = ["lang_pred", "score", "runs"]
    kept = documents.drop(*names)
    added = {"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0), "runs": F.array().cast(RUNS)}
    if model is None:
        return kept.withColumns(added)
    at = kept.columns.index("text")

    def judge(probabilities: np.ndarray) -> tuple[str, float, list[dict]]:
        if not len(probabilities):
            return UNKNOWN, 0.0, []
        mean = probabilities.mean(axis=0)
        label = probabilities.argmax(axis=1)
        ends = np.flatnonzero(np.diff(label, append=-1)) + 1
        runs = [{"lang": model.languages[label[end - 1]], "words": int(size)} for end, size in zip(ends, np.diff(ends, prepend=0), strict=True)]
        return model.languages[int(mean.argmax())], float(min(mean.max(), 1.0)), runs

    kinds = [pa.string(), pa.float64(), pa.list_(pa.struct([("lang", pa.string()), ("words", pa.int32())]))]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, size = 0, 0
            lengths = pc.fill_null(pc.utf8_length(batch.column(at)), 0).to_pylist()
            for end, length in enumerate(lengths, 1):
                size += length
                if size < SLICE and end < len(lengths):
                    continue
                part = batch.slice(start, end - start)
                found = [judge(p) for p in model.label([text or "" for text in part.column(at).to_pylist()])]
                columns = [pa.array(values, kind) for values, kind in zip(zip(*found, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], [*part.schema.names, *names])
                start, size = end, 0

    return kept.mapInArrow(add, kept.withColumns(added).schema)
