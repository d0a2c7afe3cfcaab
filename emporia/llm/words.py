"""Words of UTF-8 texts as numpy arrays: positions, hashes, shingles, minima.

A batch of texts is handled as one byte buffer, so the cost per text is small
and no Python object is made per word. Texts never run into each other: every
word belongs to one text, and shingles that would cross a border are left out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute

_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_BLOCK = 1 << 20  # bytes hashed at once: bounds memory for very long texts
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def _byte_table(is_word) -> np.ndarray:
    return np.array([is_word(b) for b in range(256)])


# Bytes of words that end at white space (space and tab to carriage return).
UNSPACED = _byte_table(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
# Bytes of words made of ASCII letters and digits and of all other scripts.
ALPHANUMERIC = _byte_table(
    lambda b: 0x30 <= b <= 0x39 or 0x41 <= b <= 0x5A or 0x61 <= b <= 0x7A or b >= 0x80)
# ASCII capitals to small letters, every other byte as it is.
LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], dtype=np.uint8)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, dtype=np.uint64)
    if n > 1:
        out[1:] = np.uint64(base)
        np.multiply.accumulate(out, out=out)
    return out


_UP = _powers(_BASE, _BLOCK + 1)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), _BLOCK + 1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the SplitMix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """The words of a run of texts, in order.

    ``text`` is each word's text (its row in the run), ``first`` the index of
    each text's first word, with the number of all words at the end.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        out = np.empty(len(self.starts), dtype=np.uint64)
        i = 0
        while i < len(self.starts):
            at = int(self.starts[i])
            j = max(i + 1, int(np.searchsorted(self.ends, at + _BLOCK, "right")))
            if self.ends[j - 1] - at > _BLOCK:  # one word longer than a block
                out[i] = self._long_word(at, int(self.ends[i]))
            else:
                block = self.data[at:self.ends[j - 1]]
                total = np.zeros(len(block) + 1, dtype=np.uint64)
                np.cumsum((block.astype(np.uint64) + np.uint64(1)) * _UP[:len(block)], out=total[1:])
                s, e = self.starts[i:j] - at, self.ends[i:j] - at
                out[i:j] = (total[e] - total[s]) * _DOWN[s]
            i = j
        return mix(out)

    def _long_word(self, start: int, end: int) -> np.uint64:
        h = 0
        for at in range(start, end, _BLOCK):
            block = self.data[at:min(end, at + _BLOCK)].astype(np.uint64)
            part = int(((block + np.uint64(1)) * _UP[:len(block)]).sum(dtype=np.uint64))
            h = (h + part * pow(_BASE, at - start, 1 << 64)) & _MASK
        return np.uint64(h)

    def word(self, i: int) -> str:
        """The text of word ``i``."""
        return self.data[self.starts[i]:self.ends[i]].tobytes().decode("utf-8", "replace")


def split_words(texts: pa.Array, is_word: np.ndarray, lower: bool = False) -> Words:
    """The words of a binary Arrow array; a null text has none."""
    if texts.null_count:
        texts = texts.fill_null(b"")
    wide = pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, dtype=np.uint8)
    data = data[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    if lower:
        data = LOWER[data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = is_word[data]
    edge = inside[1:] != inside[:-1]
    borders = offsets[1:-1]
    # a border between two texts inside a run of word bytes ends one word and starts another
    cut = np.unique(borders[inside[borders] & inside[borders + 1]])
    edges = np.flatnonzero(edge)
    starts, ends = edges[::2], edges[1::2]
    if len(cut):
        starts, ends = np.sort(np.r_[starts, cut]), np.sort(np.r_[ends, cut])
    first = np.searchsorted(starts, offsets, "left")
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    return Words(data, starts, ends, text, first)


def shingle_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` consecutive word hashes, across texts too."""
    if len(words) < n:
        return np.empty(0, dtype=np.uint64)
    size, have = 1, {1: words}
    while size * 2 <= n:
        last = have[size]
        have[size * 2] = mix(last[:-size] * np.uint64(_BASE) + last[size:])
        size *= 2
    count, out, at = len(words) - n + 1, have[size][:len(words) - n + 1], size
    for part in sorted(have, reverse=True):
        while at + part <= n:
            out = mix(out * np.uint64(_BASE) + have[part][at:at + count])
            at += part
    return out


def sliding(values: np.ndarray, width: int, pick=np.minimum) -> np.ndarray:
    """The least (or, with np.maximum, greatest) of every ``width`` values in a row."""
    count, size, best = len(values) - width + 1, 1, values
    if count <= 0:
        return values[:0]
    while size * 2 <= width:
        best = pick(best[:-size], best[size:])
        size *= 2
    return pick(best[:count], best[width - size:width - size + count])


def winnow(grams: np.ndarray, whole: np.ndarray, width: int) -> np.ndarray:
    """Which of ``grams`` are least in some run of ``width``; ``whole`` marks usable runs."""
    least = np.where(whole, sliding(grams, width), np.uint64(0))
    edge = np.zeros(width - 1, dtype=np.uint64)
    return sliding(np.r_[edge, least, edge], width, np.maximum) == grams


def runs(batch_rows: pa.Array, limit: int = 4 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges of a binary Arrow array with at most ``limit`` bytes each.

    A longer text makes a range of its own.
    """
    if not len(batch_rows):
        return
    sizes = np.array([0 if n is None else n for n in
                      pa.compute.binary_length(batch_rows).to_pylist()], dtype=np.int64)
    total, start = np.cumsum(sizes), 0
    while start < len(sizes):
        before = total[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(total, before + limit, "right")))
        yield start, end
        start = end


def pieces(text: bytes, size: int = 1 << 20) -> Iterator[bytes]:
    """A text in pieces of about ``size`` bytes, cut at white space."""
    at = 0
    while at < len(text):
        gap = _SPACE.search(text, at + size)
        end = gap.start() if gap else len(text)
        yield text[at:end]
        at = end
