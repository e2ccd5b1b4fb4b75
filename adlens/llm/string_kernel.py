"""Gap-weighted subsequence string kernel between words.

Two words are alike when they share many ordered letter triples, also where other
letters stand between them: each letter skipped multiplies a triple's weight by
``GAP_DECAY``, and a triple may span at most ``MAX_SPAN`` letters. So "idiot",
"idxiot" and "i-d-i-o-t" stay close to each other. The kernel is normalised (a word
has 1 with itself) and raised to ``SHARPNESS``, which keeps it a valid kernel and
fades chance likeness.
"""

from __future__ import annotations

import re
import unicodedata

import numpy as np

MAX_SPAN = 5
GAP_DECAY = 0.5
SHARPNESS = 4
ALPHABET = 28  # 0: outside a word, 1: word edge, 2 to 27: a to z
TRIPLES = ALPHABET**3

_SPACED_LETTERS = re.compile(rb"(?<![^ ])[a-z](?: +[a-z]){3,}(?![^ ])")


def _folding() -> tuple[bytes, bytes]:
    """For each Latin-1 character its plain small letter or a space, and those left out."""
    plain, dropped = bytearray(256), bytearray()
    for code in range(256):
        letter = unicodedata.normalize("NFKD", chr(code).lower())[0]
        plain[code] = ord(letter) if "a" <= letter <= "z" else ord("s") if letter == "ß" else 32
        if plain[code] == 32 and not chr(code).isspace():
            dropped.append(code)
    return bytes(plain), bytes(dropped)


class _OtherScripts(dict):
    """For code points outside Latin-1, found once each: a letter is one of a to z by its number,
    so that words of other scripts can be compared too; dashes and white space are spaces."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        if code < 256:
            self[code] = char
        elif char.isalpha():
            self[code] = chr(ord("a") + code * 2654435761 % 2**32 % 26)
        else:
            self[code] = " " if char.isspace() or unicodedata.category(char) == "Pd" else ""
        return self[code]


_PLAIN, _DROPPED = _folding()
_OTHERS = _OtherScripts()
_OFFSETS = [(a, b) for b in range(2, MAX_SPAN) for a in range(1, b)]


def folded_words(text: str) -> list[bytes]:
    """The words of a text as plain letters a to z.

    Accents, digits and signs inside a word are left out, hyphens too, while longer dashes part
    words. Letters of other scripts stand for one of a to z each, and four or more letters written
    apart ("i d i o t") are one word.
    """
    try:
        raw = text.encode("latin-1")
    except UnicodeEncodeError:
        raw = unicodedata.normalize("NFKD", text.lower()).translate(_OTHERS).encode("latin-1")
    letters = raw.translate(_PLAIN, _DROPPED)
    return _SPACED_LETTERS.sub(lambda m: m[0].replace(b" ", b""), letters).split()


def subsequences(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weighted letter triples of folded words: word number, triple number, weight."""
    text = b"".join(b"\x61" + w + b"\x61" + b"\x60" * MAX_SPAN for w in words)
    codes = np.frombuffer(text, np.uint8).astype(np.int32) - 96
    lengths = np.fromiter((len(w) + 2 + MAX_SPAN for w in words), np.int64, len(words))
    owner = np.repeat(np.arange(len(words)), lengths)
    ends = np.cumsum(lengths)
    codes = codes + (codes > 0)  # letters 2 to 27
    codes[ends - lengths] = 1
    codes[ends - MAX_SPAN - 1] = 1
    n = len(codes) - MAX_SPAN
    found = []
    for a, b in _OFFSETS:
        first, second, third = codes[:n], codes[a : a + n], codes[b : b + n]
        at = np.flatnonzero((first > 0) & (third > 0) & (second > 0))
        triple = (first[at] * ALPHABET + second[at]) * ALPHABET + third[at]
        found.append((owner[at], triple, np.full(len(at), GAP_DECAY ** (b - 2), np.float32)))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def landmark_table(landmarks: list[bytes]) -> np.ndarray:
    """Normalised triple weights of the landmark words, one column each."""
    table = np.zeros((TRIPLES, len(landmarks)), np.float32)
    owner, triple, weight = subsequences(landmarks)
    np.add.at(table, (triple, owner), weight)
    return table / np.maximum(np.linalg.norm(table, axis=0), 1e-9)


def kernel(words: list[bytes], table: np.ndarray, least: float = 0.0) -> np.ndarray:
    """Kernel values of each word with each landmark of a ``landmark_table``; 0 below ``least``."""
    out = np.zeros((len(words), table.shape[1]), np.float32)
    if not words:
        return out
    owner, triple, weight = subsequences(words)
    if least:
        # No landmark can be nearer than one that had the most of every triple.
        most = np.bincount(owner, weight * table.max(axis=1)[triple], len(words))
        norm = np.sqrt(np.bincount(owner, weight**2, len(words)))
        kept = (most >= least ** (1 / SHARPNESS) * norm)[owner]
        owner, triple, weight = owner[kept], triple[kept], weight[kept]
    key, where = np.unique(owner * TRIPLES + triple, return_inverse=True)
    weight = np.bincount(where, weight, len(key)).astype(np.float32)
    owner, triple = key // TRIPLES, key % TRIPLES
    norm = np.sqrt(np.bincount(owner, weight**2, len(words)))
    used = np.flatnonzero(table.any(axis=1))  # the triples that some landmark has
    column = np.full(TRIPLES, -1)
    column[used] = np.arange(len(used))
    owner, weight, triple = (x[column[triple] >= 0] for x in (owner, weight, triple))
    alike, row = np.unique(owner, return_inverse=True)
    for start in range(0, len(alike), 1000):
        part = slice(*np.searchsorted(row, (start, start + 1000)))
        has = np.zeros((min(1000, len(alike) - start), len(used)), np.float32)
        has[row[part] - start, column[triple[part]]] = weight[part]
        out[alike[start : start + 1000]] = has @ table[used]
    out = np.clip(out / np.maximum(norm, 1e-9)[:, None], 0, 1).astype(np.float32) ** SHARPNESS
    return np.where(out < least, 0, out)
