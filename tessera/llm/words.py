"""Words, shingles and row draws shared by the corpus operators.

A word is a maximal run of characters other than space and the control characters tab to
carriage return. Only A-Z are lower-cased, so the JVM and Python agree on every text.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it was."""
    return F.translate(text, UPPER, LOWER)


def draw(doc_id: Column, parts: int) -> Column:
    """A stable draw from 0 to ``parts - 1`` for a document: crc32 of its id as text. A null id
    draws 0."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts, F.lit(0))


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words of a text as UTF-8 bytes; none for a null text."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over the whole word."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def shingle_hashes(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the ``width``-word runs of a text. A text with fewer
    words has one run, the whole text; a text without words has none."""
    words = words_of(text)
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    runs = max(1, len(h) - width + 1)
    out = np.full(runs, len(words) if len(words) < width else width, np.uint64)
    for i in range(min(width, len(h))):
        out = mixed(out + h[i:i + runs])
    return np.unique(out)
