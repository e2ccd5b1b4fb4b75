"""Score texts for toxicity with a subsequence string-kernel support vector machine.

The model compares the words of a text with landmark words, those that mark toxic texts
best among the labelled ones. ``string_kernel`` does so by shared letter subsequences, so
insults count also with gaps or inserted characters, and so do unseen words of the same
make. The kernel values against the landmarks, whitened by the landmarks' own kernel
matrix, are the Nyström features of a text; a linear support vector machine learns on them.

Labelled texts are sampled up to a stated number of rows. Scoring reads every word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.string_kernel import folded_words, kernel, landmark_table

#: A worker forgets the words it has compared once it knows this many.
KNOWN_WORDS = 600_000
#: Kernel values below this are chance likeness.
LEAST_LIKENESS = 0.1
#: Texts of fewer words count as this long where shares of words are taken.
SHORT_TEXT = 20


def words_of(text: str | None) -> Counter:
    """How often each word occurs in a text."""
    return Counter(folded_words(text or ""))


class Likeness:
    """Sums of kernel values over texts; remembers the words it has compared."""

    def __init__(self, landmarks: list[bytes]) -> None:
        self.table = landmark_table(landmarks)
        self.forget()

    def forget(self) -> None:
        self.seen: set[bytes] = set()
        self.like: dict[bytes, np.ndarray] = {}  # the words that are like a landmark

    def learn(self, words: list[bytes]) -> None:
        for i in range(0, len(words), 10_000):
            part = words[i : i + 10_000]
            found = kernel(part, self.table, LEAST_LIKENESS)
            self.like.update((part[j], found[j].copy()) for j in np.flatnonzero(found.any(axis=1)))
        self.seen.update(words)

    def sums(self, texts: list[Counter]) -> tuple[np.ndarray, np.ndarray]:
        """Summed kernel values of each text with each landmark, and its number of words."""
        if len(self.seen) > KNOWN_WORDS:
            self.forget()
        self.learn(list(set().union(*texts) - self.seen))
        out = np.zeros((len(texts), self.table.shape[1]), np.float32)
        for i, words in enumerate(texts):
            for word in words.keys() & self.like.keys():
                out[i] += words[word] * self.like[word]
        return out, np.array([words.total() for words in texts], np.float32)


@dataclass(frozen=True)
class ToxicityModel:
    """Landmark words, whitening of their kernel values, and the machine's weights."""

    landmarks: list[bytes]
    whitening: np.ndarray
    weights: np.ndarray

    def features(self, likeness: Likeness, texts: list[Counter]) -> np.ndarray:
        """How much of each landmark a text has, and how dense it is; a last 1 for the bias."""
        sums, words = likeness.sums(texts)
        dense = sums @ self.whitening * (50 / np.maximum(words, SHORT_TEXT))[:, None]
        return np.hstack([np.log1p(sums), dense, np.ones((len(texts), 1))]).astype(np.float32)


def train_machine(features: np.ndarray, labels: np.ndarray, cost: float = 1.0, rounds: int = 50) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss, by Newton steps."""
    x, sign = features.astype(np.float64), np.where(labels > 0, 1.0, -1.0)
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        slack = 1 - sign * (x @ weights)
        inside = x[slack > 0]
        gradient = weights - 2 * cost * inside.T @ (sign * slack)[slack > 0]
        step = np.linalg.solve(np.eye(len(weights)) + 2 * cost * inside.T @ inside, gradient)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts each word occurs, by batch."""
    for batch in batches:
        toxic: Counter = Counter()
        clean: Counter = Counter()
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist(), strict=True):
            (toxic if label else clean).update({w for w in folded_words(text or "") if len(w) > 1})
        words = list(toxic | clean)
        yield pa.RecordBatch.from_arrays(
            [pa.array(words, pa.binary()), pa.array([toxic[w] for w in words]), pa.array([clean[w] for w in words])],
            ["word", "toxic", "clean"],
        )


def train(documents: DataFrame, labels: DataFrame, landmarks: int = 96, max_rows: int = 20_000) -> ToxicityModel | None:
    """Learn from the texts of ``documents`` that ``labels`` (doc_id, toxic) marks 1 or 0.

    At most ``max_rows`` labelled rows are used, picked by a hash of their doc_id; that bounds
    what reaches the driver. None when they don't hold both kinds.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    known = known.select("doc_id", F.col("toxic").alias("label"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows)
    labelled = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "label")
    toxic, rows = labelled.agg(F.sum("label"), F.count("*")).first()
    if not rows or not 0 < toxic < rows:
        return None
    counts = labelled.mapInArrow(_count_words, "word binary, toxic long, clean long")
    counts = counts.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    odds = (F.col("toxic") + 0.5) / (F.col("clean") + 0.5) * ((rows - toxic + 1) / (toxic + 1))
    best = counts.orderBy(F.desc(F.col("toxic") * F.log(odds)), "word").limit(landmarks).collect()
    words = [bytes(r["word"]) for r in best]
    if not words:
        return None
    own = kernel(words, landmark_table(words)).astype(np.float64)
    values, vectors = np.linalg.eigh((own + own.T) / 2)
    whitening = (vectors / np.sqrt(np.maximum(values, 0) + 0.1)) @ vectors.T
    model = ToxicityModel(words, whitening.astype(np.float32), np.zeros(0))

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        likeness = Likeness(model.landmarks)
        for batch in batches:
            x = model.features(likeness, [words_of(t) for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array([r.tobytes() for r in x], pa.binary())], ["label", "x"])

    found = labelled.mapInArrow(featurize, "label int, x binary").collect()
    x = np.stack([np.frombuffer(r["x"], np.float32) for r in found])
    return ToxicityModel(words, model.whitening, train_machine(x, np.array([r["label"] for r in found])))


def score(documents: DataFrame, model: ToxicityModel | None, names: tuple[str, str] = ("score", "predicted")) -> DataFrame:
    """Add a score (0 to 1) and a prediction (1 from 0.5 on) to ``documents``, called ``names``.

    A null text is an empty one. Without a model every text scores 0. Columns of these names
    are replaced.
    """
    kept = documents.drop(*names)
    added = {names[0]: F.lit(0.0), names[1]: F.lit(0)}
    if model is None:
        return kept.withColumns(added)
    text_at = kept.columns.index("text")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        likeness = Likeness(model.landmarks)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                x = model.features(likeness, [words_of(t) for t in part.column(text_at).to_pylist()])
                scores = 1 / (1 + np.exp(-2 * np.clip(x @ model.weights, -50, 50)))
                columns = [*part.columns, pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, [*part.schema.names, *names])

    return kept.mapInArrow(judge, kept.withColumns(added).schema)
