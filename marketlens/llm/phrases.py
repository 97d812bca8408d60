"""Document fingerprints whose likeness follows how well documents compress together.

A document is read once, as a dictionary coder would: each phrase is the longest one already in
the document's dictionary plus one more symbol, and then joins the dictionary. Symbols are words;
in scripts written without spaces, single characters. Documents with much text in common build
many of the same phrases, also where passages moved, and those phrases would serve both.

The fingerprint holds the smallest hashes of the phrase set. From two fingerprints alone,
``likeness`` estimates the share of phrases that the documents have in common; it is exact
for documents with no more phrases together than a fingerprint holds.

    docs.select("doc_id", phrase_fingerprint("text"))
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType, StringType

from .textarrays import mix, prefix_hashes, runs, span_hashes, text_buffers

KEPT = 128  # hashes in a fingerprint; the estimate's standard error is at most 0.045
DIGITS = 12
_CHUNK = 1 << 20
_MASK = (1 << 64) - 1


def symbols(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all symbols of a run of UTF-8 documents, and the offsets of each document's symbols.

    Symbols are separated by ASCII white space; characters from U+3000 on stand for themselves.
    """
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    filled = np.ones(len(data) + 1, bool)
    filled[:-1] = (data != 32) & ((data < 9) | (data > 13))
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    alone = data[lead] >= 0xE3
    begins = edge.copy()
    begins[lead[alone]] = True
    begins[lead[1:][alone[:-1]]] = True
    begins[1:] |= ~filled[:-1]
    begins[:-1] &= filled[:-1]
    start = np.flatnonzero(begins[:-1])
    stops = begins | edge | ~filled
    end = np.flatnonzero(stops)
    end = end[np.searchsorted(end, start, "right")]
    return span_hashes(prefix_hashes(data), start, end), np.searchsorted(start, offsets)


def phrase_set(words: np.ndarray) -> set[int]:
    """Hashes of the phrases that a dictionary coder forms from one document's symbols."""
    seen: set[int] = set()
    add, phrase = seen.add, 0
    for at in range(0, len(words), _CHUNK):
        for word in words[at:at + _CHUNK].tolist():
            phrase = (phrase * 0x9E3779B1 + word) & _MASK
            if phrase not in seen:
                add(phrase)
                phrase = 0
    return seen


def _fingerprint(phrases: set[int]) -> str:
    hashes = mix(np.fromiter(phrases, np.uint64, len(phrases))) >> np.uint64(64 - 4 * DIGITS)
    if len(hashes) > 2 * KEPT:
        hashes = np.partition(hashes, 2 * KEPT)[:2 * KEPT]
    return np.unique(hashes)[:KEPT].astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - DIGITS // 2:].tobytes().hex()


@arrow_udf(StringType())
def phrase_fingerprint(texts: pa.Array) -> pa.Array:
    """A text's fingerprint: up to 128 hashes of 12 hexadecimal digits, ascending.

    Equal texts have equal fingerprints. A text without a symbol, or null, has an empty one.
    """
    data, offsets = text_buffers(texts)
    out = []
    for _, _, part, at in runs(data, offsets):
        words, first = symbols(part, at)
        out += [_fingerprint(phrase_set(words[a:b])) for a, b in zip(first[:-1], first[1:])]
    return pa.array(out, pa.string())


@arrow_udf(DoubleType())
def likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    """Estimated share, from 0 to 1, of the phrases of two documents that both have; 1 for two empty fingerprints."""
    out = []
    for a, b in zip(left.cast(pa.binary()).to_pylist(), right.cast(pa.binary()).to_pylist()):
        if a == b:
            out.append(None if a is None else 1.0)
            continue
        merged = np.sort(np.frombuffer((a or b"") + (b or b""), f"S{DIGITS}"))
        fresh = np.append(True, merged[1:] != merged[:-1])
        number = np.cumsum(fresh)
        least = min(int(number[-1]), KEPT)
        out.append(np.count_nonzero(~fresh & (number <= least)) / least)
    return pa.array(out, pa.float64())
