"""Link documents whose sets of word n-grams are alike, and group them by their links.

Two documents link when the Jaccard similarity of their sets reaches a threshold. With all
n-grams in one order, the rarest first, sets so alike must share one within a short prefix,
and ``k`` within a prefix longer by ``k - 1`` (Wang et al., "Can we beat the prefix
filtering?", 2012). Each document takes the length that promises the least work by the
frequency of its n-grams, and a pair is compared only when it shares as many as the shorter
of its two lengths asks for. A shared n-gram with too few others behind it for a link doesn't
count, so a common passage that ends many short documents doesn't pair them all.

Documents with equal sets are one from the start. Then each holder of an n-gram is compared
with the holder that has the fewest rarer n-grams, most often the text that the others were
made from, which joins large groups of near copies by a star of links.
Only pairs that are still in different groups remain to be compared, so the work doesn't
grow with the square of a group's size, and no group is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.storage import stored
from adlens.llm.word_hashes import WordHashes
from adlens.operators.components import connected_components

#: Counters of n-gram frequencies in each of two rows. They are shared by hash, so their number
#: doesn't grow with the corpus; they only steer the order, and any order gives the same links.
COUNTERS = 2**18
LONGEST = 4  # most shared n-grams that a prefix is made for
COMPARISON = 5.0  # work of comparing a pair, in entries of an n-gram's list
#: Pairs of ids sent to every executor at most, 32 MB; beyond, documents are joined by a shuffle.
BROADCAST_PAIRS = 2_000_000


def ngrams(text: str | None, n: int, hashes: WordHashes) -> np.ndarray:
    """Distinct hashed word n-grams of a text; a shorter text has one, of all its words."""
    words = hashes.of((text or "").encode().lower().split())
    if not len(words):
        return words
    n = min(n, len(words))
    mixed = np.full(len(words) - n + 1, n, np.uint64)
    for k in range(n):
        mixed = (mixed ^ words[k : len(words) - n + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def _counters(grams: np.ndarray) -> np.ndarray:
    """The counter of each n-gram in both rows; a rare one seldom meets a frequent one in both."""
    return np.stack([grams % COUNTERS, COUNTERS + (grams >> np.uint64(40)) % COUNTERS]).astype(np.int64)


def _frequencies(documents: DataFrame, n: int) -> np.ndarray:
    """How often the n-grams of each counter occur in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts, held, size = WordHashes(), np.zeros(2 * COUNTERS, np.int64), [], 0
        for batch in batches:
            for text in batch.column("text"):
                held.append(ngrams(text.as_py(), n, hashes))
                size += len(held[-1])
                if size > COUNTERS:
                    counts += np.bincount(_counters(np.concatenate(held)).ravel(), minlength=len(counts))
                    held, size = [], 0
        if held:
            counts += np.bincount(_counters(np.concatenate(held)).ravel(), minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["counter", "n"])

    found = documents.select("text").mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n"))
    out = np.zeros(2 * COUNTERS)
    table = found.toArrow()
    out[table.column("counter").to_numpy()] = table.column("n").to_numpy()
    # What chance puts on every counter isn't the frequency of one n-gram.
    return np.maximum(out - out.mean(), 1)


def _prefixes(documents: DataFrame, n: int, percent: int, frequencies: np.ndarray) -> DataFrame:
    """Size and identity of each document's set, and its prefix from the rarest n-gram on.

    ``wanted`` is the number of shared n-grams that the prefix is made for; the last
    ``wanted - 1`` of its entries are those that lengthen it. ``last`` is the place of its last
    entry in the order of all n-grams.
    """

    def prefix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sizes, identities, prefixes, wanted, last = [], [], [], [], []
            for text in batch.column("text"):
                own = ngrams(text.as_py(), n, hashes)
                size = len(own)
                shared = -(-percent * size // 100)  # the least that a link has in common
                often = frequencies[_counters(own)].min(axis=0)
                order = np.lexsort((own.view(np.int64), often))[: size - shared + LONGEST]
                work = np.cumsum(often[order])
                options = range(1, min(LONGEST, shared) + 1)
                # Entries further behind only count for sets of another size, which are fewer.
                apart = size - -(-2 * percent * size // (100 + percent))
                best = min(options, key=lambda k: work[apart + k - 1] * (1 + COMPARISON / k), default=0)
                sizes.append(size)
                # Two sums of differently mixed hashes tell sets apart.
                second = (own ^ (own >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
                identities.append(np.array([own.sum(), (second ^ (second >> np.uint64(32))).sum()], np.uint64).tobytes())
                taken = order[: size - shared + best]
                prefixes.append(own[taken].view(np.int64))
                wanted.append(best)
                last.append({"often": often[taken[-1]], "gram": own[taken[-1]].astype(np.int64)} if size else None)
            columns = [
                batch.column("doc_id"),
                pa.array(sizes, pa.int64()),
                pa.array(identities, pa.binary()),
                pa.array(prefixes, pa.list_(pa.int64())),
                pa.array(wanted, pa.int32()),
                pa.array(last, pa.struct([("often", pa.float64()), ("gram", pa.int64())])),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_id", "prefix", "wanted", "last"])

    schema = "doc_id long, n_shingles long, set_id binary, prefix array<long>, wanted int, last struct<often: double, gram: long>"
    return stored(documents.select("doc_id", "text").mapInArrow(prefix, schema), "ngram-prefixes")


def _alike(pairs: DataFrame, documents: DataFrame, n: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (u, v) whose full sets link."""
    pairs = stored(pairs, "ngram-pairs")
    few = pairs.count() <= BROADCAST_PAIRS

    def sets(wanted: DataFrame, key: str, name: str) -> DataFrame:
        """Rows of ``wanted`` with the set of the document that ``key`` names."""
        ids = wanted.columns

        def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hashes = WordHashes()
            for batch in batches:
                grams = [ngrams(t.as_py(), n, hashes).view(np.int64) for t in batch.column("text")]
                columns = [batch.column(c) for c in ids]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(grams, pa.list_(pa.int64()))], [*ids, name])

        found = documents.select("doc_id", "text").join(F.broadcast(wanted) if few else wanted, F.col("doc_id") == F.col(key))
        schema = "".join(f"{c} long, " for c in ids) + f"{name} array<long>"
        return found.select(*ids, "text").mapInArrow(collect, schema)

    both = sets(pairs, "v", "b").join(sets(pairs.select("u").distinct(), "u", "a"), "u")
    common = F.size(F.array_intersect("a", "b"))
    return both.where(100 * common >= percent * (F.size("a") + F.size("b") - common)).select("u", "v")


def link_documents(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Group ``documents`` (doc_id, text) by links of at least ``percent`` similarity.

    Returns doc_id, n_shingles (size of its set) and component_id, the least doc_id that links
    lead to, itself included. Words are split at ASCII white space and compared without the
    case of A to Z. Texts without words, null ones too, link with nothing. Rows with equal ids
    are one document to the links; rows without an id only group with rows of equal sets. Other
    columns are left out.
    """
    prefixes = _prefixes(documents, n, percent, _frequencies(documents, n))
    some = prefixes.where("n_shingles > 0")
    classes = stored(some.groupBy("set_id").agg(F.min("doc_id").alias("node")).where("node is not null"), "ngram-classes")
    holders = some.join(classes, (some["set_id"] == classes["set_id"]) & (some["doc_id"] == classes["node"]))
    entries = holders.select("node", "n_shingles", "wanted", F.posexplode("prefix").alias("at", "gram"), F.size("prefix").alias("length"))
    level = F.greatest(F.lit(1), F.col("at") - F.col("length") + F.col("wanted") + 1)  # the shortest prefix with the entry
    entries = entries.select("gram", "node", F.col("n_shingles").alias("size"), "wanted", level.alias("level"), "at")
    first = F.min(F.struct("at", "node", "size", "wanted", "level"))
    firsts = entries.groupBy("gram").agg(first.alias("first"), F.count("*").alias("holders"))
    shared = stored(entries.join(firsts.where("holders > 1").drop("holders"), "gram"), "ngram-entries")

    def counts(a: str, b: str) -> str:
        """Whether the n-gram that entries ``a`` and ``b`` share may be among the first wanted ones of a link.

        All but those first ones lie behind the entry in both sets, and must be enough for a link.
        """
        wanted = f"least({a}wanted, {b}wanted)"
        behind = f"least({a}size - {a}at, {b}size - {b}at)"
        return (
            f"greatest({a}level, {b}level) <= {wanted} and 100 * least({a}size, {b}size) >= {percent} * greatest({a}size, {b}size) "
            f"and {100 + percent} * ({behind} + {wanted} - 1) >= {percent} * ({a}size + {b}size)"
        )

    star = shared.where("node != first.node").where(counts("", "first."))
    star = star.select(F.least("first.node", "node").alias("u"), F.greatest("first.node", "node").alias("v")).distinct()
    links = stored(_alike(star, documents, n, percent), "ngram-links")
    nodes = classes.select("node")
    groups = stored(connected_components(nodes, links), "ngram-groups")

    # N-grams held by several groups: compare what isn't of the largest group there with the rest.
    # A document shares at most what lies behind its prefix and the entries that others hold too. That
    # is sure where the other prefix reaches as far in the order, or else holds for the other document.
    held = shared.groupBy("node").agg(F.count("*").alias("held"))
    behind = holders.select("node", "last", (F.col("n_shingles") - F.size("prefix")).alias("behind"))
    most = held.join(behind, "node").select("node", "last", (F.col("behind") + F.col("held")).alias("most"))
    # Pairs with an n-gram's first holder have been compared already.
    grouped = shared.where("node != first.node").drop("first").join(groups, "node")
    parts = grouped.groupBy("gram", "component").count()
    largest = parts.groupBy("gram").agg(F.max(F.struct("count", "component"))["component"].alias("largest"), F.count("*").alias("groups"))
    mixed = grouped.join(largest.where("groups > 1").drop("groups"), "gram")
    mixed = stored(mixed.join(most, "node"), "ngram-mixed")
    a, b = mixed.where("component != largest").alias("a"), mixed.alias("b")
    apart = "a.component != b.component and (b.component = b.largest or a.node < b.node)"
    enough = f"{100 + percent} * if(a.last <= b.last, a.most, b.most) >= {percent} * (a.size + b.size)"
    matches = a.join(b, (F.col("a.gram") == F.col("b.gram")) & F.expr(f"{apart} and {counts('a.', 'b.')} and {enough}"))
    counted = matches.groupBy(F.least("a.node", "b.node").alias("u"), F.greatest("a.node", "b.node").alias("v")).agg(
        F.count("*").alias("matches"), F.first(F.least("a.wanted", "b.wanted")).alias("wanted")
    )
    more = stored(_alike(counted.where("matches >= wanted").select("u", "v"), documents, n, percent), "ngram-links")
    # Links between groups join them; a group's least node stands for it.
    named = more.join(groups.select(F.col("node").alias("u"), F.col("component").alias("cu")), "u")
    named = named.join(groups.select(F.col("node").alias("v"), F.col("component").alias("cv")), "v")
    merged = connected_components(groups.select(F.col("component").alias("node")), named.select(F.col("cu").alias("u"), F.col("cv").alias("v")))
    final = groups.join(merged.select(F.col("node").alias("component"), F.col("component").alias("component_id")), "component")
    by_set = classes.join(final.select("node", "component_id"), "node").select("set_id", "component_id")
    out = prefixes.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_id")).alias("set_id")).join(by_set, "set_id", "left")
    return out.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
