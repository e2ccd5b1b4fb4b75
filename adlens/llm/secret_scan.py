"""Find secrets in texts: known forms, and strings too random to be words.

Three patterns find assignments to secret names, cloud access keys and long hexadecimal
strings. Other long strings are candidates: a window slides over each, its character counts
are kept up to date as one character enters and another leaves, and the Shannon entropy of
the most random window decides by the string's character class. Strings of forms on the
allow-list are left alone. All of it is built-in functions.

Spans are (start, kind, end) with positions in code points, the end exclusive.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans with the same start are listed.
KINDS = ["assign", "access", "hex", "entropy"]
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_LENGTH = 8
ACCESS = "AKIA[A-Z0-9]{12,}"
HEX = "[0-9a-f]{32,}"
#: Strings with a letter and a digit.
CANDIDATE = r"(?<![A-Za-z0-9+/=_-])(?=[A-Za-z+/=_-]*[0-9])(?=[0-9+/=_-]*[A-Za-z])[A-Za-z0-9+/=_-]{20,}"
WINDOW = 20
#: Character classes with the entropy in bits from which a window of them is no text.
CLASSES = {"[0-9A-Fa-f-]+": 3.2, "[0-9a-z_-]+|[0-9A-Z_-]+": 3.75, ".+": 3.8}
#: Forms that look random but are no secrets: UUIDs, paths, alphabets, sample values. The
#: possessive "+" keeps a path of many parts from filling the stack.
ALLOWED = (
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$|^[a-z]+(/[a-z0-9_.-]{1,16}){2,}+$|0123456789|abcdefghij|qwertyuiop"
    r"|example|sample|placeholder|changeme|x{6}"
)
MATCHES = "array<struct<start: int, end: int, value: string>>"
#: Elements of an array that are worked on at a time.
BLOCK = 256
SPAN = "array<struct<start: int, kind: int, end: int>>"
#: Code of the first character of candidates, and how many codes there are up to "z".
FIRST_CODE, CODES = ord("+"), ord("z") - ord("+") + 1


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, not for each element that ``use`` looks at."""
    return F.get(F.transform(F.array(value), use), 0)


def _blocks(values: Column) -> Column:
    """``values`` in arrays of at most ``BLOCK``."""
    numbers = F.sequence(F.lit(0), F.floor((F.size(values) - 1) / BLOCK).cast("int"))
    return F.transform(numbers, lambda i: F.slice(values, i * BLOCK + 1, BLOCK))


def _running(numbers: Column, join: Callable[[Column, Column], Column]) -> Column:
    """What ``join`` makes of the numbers up to each place, such as their sum.

    An aggregate copies its state at every step, so the results of a block are gathered first
    and those of earlier blocks joined to them; else the time would grow with the square.
    """

    def gather(block: Column) -> Column:
        none = F.array().cast("array<int>")
        return F.aggregate(block, none, lambda done, x: F.concat(done, F.array(F.coalesce(join(F.get(done, F.size(done) - 1), x), x))))

    def joined(blocks: Column) -> Column:
        lasts = F.transform(blocks, lambda b: F.element_at(b, -1))
        before = F.aggregate(lasts, F.array(F.lit(0)), lambda done, x: F.concat(done, F.array(join(F.element_at(done, -1), x))))
        whole = F.zip_with(blocks, F.slice(before, F.lit(1), F.size(blocks)), lambda b, start: F.transform(b, lambda x: join(start, x)))
        return F.flatten(whole)

    return _once(F.transform(_blocks(numbers), gather), joined)


def _matches(text: Column, pattern: str) -> Column:
    """A pattern's matches with their positions, leftmost and not overlapping.

    Matches and the gaps between them add up to the positions.
    """
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def found(values: Column) -> Column:
        sizes = F.zip_with(F.slice(gaps, F.lit(1), F.size(values)), values, lambda gap, value: gap + F.length(value))
        ends = _once(sizes, lambda sizes: _running(sizes, operator.add))
        return F.zip_with(ends, values, lambda end, v: F.struct((end - F.length(v)).alias("start"), end.alias("end"), v.alias("value")))

    return F.when(text.rlike(pattern), _once(values, found)).otherwise(F.array().cast(MATCHES))


def _covered(match: Column, spans: Column) -> Column:
    """Whether ``match`` overlaps one of the ``spans``, which are in order and apart.

    Only the last span that begins before the match ends can; halving steps find its place.
    """
    steps = F.array(*[F.lit(2**i) for i in reversed(range(31))])

    def further(place: Column, step: Column) -> Column:
        fits = step <= F.size(spans) - place
        return F.when(fits & (F.get(spans, place + step - 1)["start"] < match["end"]), place + step).otherwise(place)

    last = F.aggregate(steps, F.lit(0), further)
    return F.coalesce(F.get(spans, last - 1)["end"] > match["start"], F.lit(False))


def highest_entropy(value: Column, window: int = WINDOW) -> Column:
    """Entropy in bits of the most random window of ``value``, a string of candidate characters.

    The entropy of a window of n characters is log2(n) less the sum of c * log2(c) over its
    counts c, divided by n. Each step changes two counts and so two terms of that sum.
    """
    terms = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 2)])

    def code(at: Column) -> Column:
        return F.ascii(F.substring(value, at, F.lit(1))) - FIRST_CODE

    def change(state: Column, code: Column, by: int) -> Column:
        count = F.element_at(state["counts"], code + 1)
        total = state["total"] + F.element_at(terms, count + by + 1) - F.element_at(terms, count + 1)
        counts = F.transform(state["counts"], lambda c, i: F.when(i == code, c + by).otherwise(c))
        return F.struct(counts.alias("counts"), total.alias("total"), state["least"].alias("least"))

    def step(state: Column, at: Column) -> Column:
        left = F.when(at > window, change(state, code(at - window), -1)).otherwise(state)
        now = change(left, code(at), 1)
        least = F.when(at >= window, F.least(now["least"], now["total"])).otherwise(now["least"])
        return F.struct(now["counts"].alias("counts"), now["total"].alias("total"), least.alias("least"))

    start = F.struct(
        F.array_repeat(F.lit(0), CODES).alias("counts"), F.lit(0.0).alias("total"), F.lit(window * math.log2(window)).alias("least")
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.length(value)), start, step, lambda s: F.lit(math.log2(window)) - s["least"] / F.lit(float(window))
    )


def _is_random(value: Column) -> Column:
    bound = F.lit(None).cast("double")
    for pattern, bits in reversed(CLASSES.items()):
        bound = F.when(value.rlike(f"^({pattern})$"), bits).otherwise(bound)
    return ~value.rlike(ALLOWED) & (highest_entropy(value) >= bound)


def find_secrets(documents: DataFrame, name: str = "secrets") -> DataFrame:
    """Add ``name`` to each document: the spans of secrets in its column ``text``, in order.

    Strings of high entropy count where no known form lies. A null text has no secrets. A
    column of that name is replaced.
    """
    text = F.coalesce("text", F.lit(""))
    assigned = F.filter(
        _matches(text, ASSIGN), lambda m: F.length(F.regexp_extract(m["value"], ASSIGN, 1)) >= ASSIGNED_LENGTH
    )
    found = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != name]).alias("row"),
        assigned.alias("assign"),
        _matches(text, ACCESS).alias("access"),
        _matches(text, HEX).alias("hex"),
        _matches(text, CANDIDATE).alias("random"),
    )

    def suspicious(match: Column) -> Column:
        return ~_covered(match, F.col("assign")) & ~_covered(match, F.col("access")) & ~_covered(match, F.col("hex")) & _is_random(match["value"])

    def spans(matches: Column, kind: str) -> Column:
        number = F.lit(KINDS.index(kind))
        return F.transform(matches, lambda m: F.struct(m["start"].alias("start"), number.alias("kind"), m["end"].alias("end")))

    added = F.when(F.size("random") > 0, F.filter("random", suspicious)).otherwise(F.col("random"))
    every = F.concat(*[spans(F.col(k), k) for k in KINDS[:-1]], spans(added, "entropy"))
    return found.select("row.*", F.array_sort(every).cast(SPAN).alias(name))


def redact(documents: DataFrame, mark: str = "[secret]") -> DataFrame:
    """Replace every secret in the column ``text`` by ``mark``; overlapping spans are one.

    ``n_chars`` is counted anew where the table has it.
    """
    name = "secrets"
    while name in documents.columns:
        name += "_"
    text, spans = F.col("text"), F.col(name)
    ends = _once(F.transform(spans, lambda s: s["end"]), lambda ends: _running(ends, F.greatest))
    # What to keep: the text between the end so far and the next secret, and after the last one.
    kept = F.zip_with(
        F.concat(F.array(F.lit(0)), ends),
        spans,
        lambda end, span: F.struct(end.alias("from"), F.coalesce(span["start"], F.length(text)).alias("to"), span.isNotNull().alias("marked")),
    )

    def join_block(block: Column) -> Column:
        first = F.get(block, 0)["from"]
        part = F.substring(text, first + 1, F.array_max(F.transform(block, lambda k: k["to"])) - first)

        def piece(part: Column, k: Column) -> Column:
            own = F.concat(F.substring(part, k["from"] - first + 1, k["to"] - k["from"]), F.when(k["marked"], mark).otherwise(""))
            return F.when(k["to"] >= k["from"], own).otherwise("")

        return _once(part, lambda part: F.array_join(F.transform(block, lambda k: piece(part, k)), ""))

    clean = F.array_join(_once(kept, lambda kept: F.transform(_blocks(kept), join_block)), "")
    found = find_secrets(documents, name)
    out = found.withColumn("text", F.when(F.size(name) > 0, clean).otherwise(F.col("text"))).drop(name)
    return out.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in out.columns else out
