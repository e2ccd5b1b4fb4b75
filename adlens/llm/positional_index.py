"""Find benchmark texts in training documents with a positional inverted index.

The index is stored in shards of many documents each. A shard lists for every term its
positions in the shard's documents. To find a phrase, the lists of its terms are shifted by
the terms' offsets and intersected, the rarest first, so most phrases end after one or two
short lists. With a ``slop`` each term may stand that many words from its place.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.storage import stored
from adlens.llm.word_hashes import WordHashes

#: Words of a shard, unless one document has more.
SHARD_WORDS = 1_000_000
#: Small letters, digits and all beyond ASCII make words; capitals are lowered.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))

INDEX_SCHEMA = "shard long, documents array<struct<doc_id: long, start: int, words: int>>, terms binary, ends binary, positions binary"


def words_of(text: str | None) -> list[bytes]:
    """The words of a text in lower case."""
    return (text or "").encode().translate(_WORD_BYTES).split()


def build_index(documents: DataFrame, gap: int) -> DataFrame:
    """Index the words of ``documents`` (doc_id, text), a row for each shard.

    ``gap`` unused positions follow each document, so that no phrase of so many words, slop
    included, runs into the next one.
    """

    def shard(number: int, ids: list[int | None], texts: list[np.ndarray]) -> pa.RecordBatch:
        sizes = np.array([len(t) for t in texts])
        starts = np.cumsum(sizes + gap) - sizes - gap
        terms = np.concatenate(texts)
        places = np.arange(len(terms)) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
        order = np.argsort(terms, kind="stable")
        kinds, first = np.unique(terms[order], return_index=True)
        ends = np.append(first[1:], len(terms)) if len(terms) else first
        rows = [{"doc_id": i, "start": s, "words": n} for i, s, n in zip(ids, starts.tolist(), sizes.tolist(), strict=True)]
        item = pa.struct([("doc_id", pa.int64()), ("start", pa.int32()), ("words", pa.int32())])
        parts = (kinds.astype("<u8"), ends.astype("<i4"), places[order].astype("<i4"))
        return pa.RecordBatch.from_arrays(
            [pa.array([number]), pa.array([rows], pa.list_(item)), *(pa.array([p.tobytes()], pa.binary()) for p in parts)],
            ["shard", "documents", "terms", "ends", "positions"],
        )

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = count(TaskContext.get().partitionId() << 32)
        hashes, ids, texts, size = WordHashes(), [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                texts.append(hashes.of(words_of(text.as_py())))
                ids.append(doc_id)
                size += len(texts[-1]) + gap
                if size >= SHARD_WORDS:
                    yield shard(next(numbers), ids, texts)
                    ids, texts, size = [], [], 0
        if ids:
            yield shard(next(numbers), ids, texts)

    return documents.select("doc_id", "text").mapInArrow(index, INDEX_SCHEMA)


class Phrases:
    """The windows of a block of items, each distinct one once."""

    def __init__(self, items: list[tuple[int, str]], window: int) -> None:
        found: dict[bytes, set[int]] = {}
        hashes = WordHashes()
        for item_id, text in items:
            terms = hashes.of(words_of(text))
            for i in range(max(1, len(terms) - window + 1) if len(terms) else 0):
                found.setdefault(terms[i : i + window].tobytes(), set()).add(item_id)
        self.windows = [np.frombuffer(w, np.uint64) for w in found]
        self.items = list(found.values())
        self.terms = np.concatenate([*self.windows, np.zeros(0, np.uint64)])
        self.sizes = np.array([len(w) for w in self.windows], np.int64)


def _near(places: np.ndarray, wanted: np.ndarray, slop: int) -> np.ndarray:
    """Whether ``places`` (sorted) has a value within ``slop`` of each wanted one."""
    at = np.searchsorted(places, wanted - slop)
    return places[np.minimum(at, len(places) - 1)] <= wanted + slop if slop else places[np.minimum(at, len(places) - 1)] == wanted


def _search(shard: dict, phrases: Phrases, slop: int) -> Iterator[tuple[int, np.ndarray]]:
    """Number of each phrase found in a shard, with the positions where it starts."""
    terms, ends = np.frombuffer(shard["terms"], "<u8"), np.frombuffer(shard["ends"], "<i4")
    positions = np.frombuffer(shard["positions"], "<i4")
    if not len(terms) or not len(phrases.windows):
        return
    at = np.minimum(np.searchsorted(terms, phrases.terms), len(terms) - 1)
    begins = np.append(0, ends[:-1])
    frequency = np.where(terms[at] == phrases.terms, ends[at] - begins[at], 0)
    first = np.cumsum(phrases.sizes) - phrases.sizes
    for k in np.flatnonzero(np.minimum.reduceat(frequency, first)):
        own = slice(first[k], first[k] + phrases.sizes[k])
        starts = None
        for offset in np.argsort(frequency[own], kind="stable"):
            term = at[own][offset]
            places = positions[begins[term] : ends[term]]
            starts = places - offset if starts is None else starts[_near(places, starts + offset, slop)]
            if not len(starts):
                break
        else:
            yield k, starts


def find_items(documents: DataFrame, items: DataFrame, window: int = 10, slop: int = 0, block: int = 50_000) -> DataFrame:
    """Which of ``items`` (item_id, text) occur in each of ``documents`` (doc_id, text).

    A phrase is ``window`` consecutive words of an item, or all words of a shorter one. Returns
    for each document doc_id, n_words, hits (runs of words inside found phrases, as start and
    end) and items (ids of the items found). Null texts have no words, and items without words
    or id are left out. Repeated documents are searched each, and other columns are left out.
    Items are searched in blocks of ``block`` rows, so neither the driver nor a task holds more.
    """
    index = stored(build_index(documents, window + 2 * slop), "positional-index")
    rows = items.where("item_id is not null and text is not null").select("item_id", "text").toLocalIterator()
    first = _find_block(index, list(islice(rows, block)), window, slop)
    more = [stored(_find_block(index, b, window, slop), "phrase-hits") for b in iter(lambda: list(islice(rows, block)), [])]
    if not more:
        return first.drop("shard", "start")
    every = reduce(DataFrame.unionByName, more, first)
    merged = every.groupBy("shard", "start").agg(
        F.first("doc_id").alias("doc_id"),
        F.first("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list("hits"))).alias("hits"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
    )
    return merged.drop("shard", "start").withColumn("hits", F.expr(_MERGED_RUNS))


#: Sorted runs with those that touch or overlap made one.
_MERGED_RUNS = """aggregate(hits, cast(array() as array<struct<start: int, end: int>>), (done, run) ->
    if(size(done) > 0 and run.start <= element_at(done, -1).end,
       concat(slice(done, 1, size(done) - 1), array(named_struct('start', element_at(done, -1).start, 'end', greatest(element_at(done, -1).end, run.end)))),
       concat(done, array(run))))"""


def _find_block(index: DataFrame, items: list, window: int, slop: int) -> DataFrame:
    phrases = Phrases([(r["item_id"], r["text"]) for r in items], window)
    run = pa.struct([("start", pa.int32()), ("end", pa.int32())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in (row for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist()):
                documents = shard["documents"]
                starts = np.array([d["start"] for d in documents])
                hit = np.zeros(starts[-1] + documents[-1]["words"] + 2, np.int8)
                own: list[set[int]] = [set() for _ in documents]
                for k, places in _search(shard, phrases, slop):
                    places = places[places >= 0]
                    hit[(places[:, None] + np.arange(phrases.sizes[k])).ravel()] = 1
                    for d in np.unique(np.searchsorted(starts, places, "right") - 1):
                        own[d] |= phrases.items[k]
                edges = np.flatnonzero(np.diff(hit, prepend=0))
                begins, ends = edges[::2], edges[1::2]
                owner = np.searchsorted(starts, begins, "right") - 1
                hits: list[list[dict]] = [[] for _ in documents]
                for d, a, b in zip(owner, begins, ends, strict=True):
                    n = documents[d]["words"]
                    hits[d].append({"start": int(a - starts[d]), "end": int(min(b - starts[d], n))})
                columns = [
                    pa.array([d["doc_id"] for d in documents], pa.int64()),
                    pa.array([d["words"] for d in documents], pa.int64()),
                    pa.array(hits, pa.list_(run)),
                    pa.array([sorted(x) for x in own], pa.list_(pa.int64())),
                    pa.array([shard["shard"]] * len(documents), pa.int64()),
                    pa.array(starts, pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "hits", "items", "shard", "start"])

    schema = "doc_id long, n_words long, hits array<struct<start: int, end: int>>, items array<long>, shard long, start long"
    return index.mapInArrow(search, schema)
