"""Words of many texts at once, as NumPy arrays.

The operators of this package that run Python inside Spark tasks read Arrow batches.  The
helpers here find the words of a whole batch in its UTF-8 buffer and hash words and runs of
words with vector operations, so no Python code runs per word.  Texts are processed in
slices of bounded size, whatever the size of the batches Spark sends.

Hashes are 64 bits wide.  Two different words, or runs of words, share one with a chance of
about 1 in 10^19.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that the array operations work on at a time.
SLICE_BYTES = 2 << 20
_SEGMENT = 1 << 15
_P = np.uint64(0x9E3779B97F4A7C15)
_P_INVERSE = np.uint64(pow(int(_P), -1, 1 << 64))
_Q = 0xD6E8FEB86659FD93

#: ASCII white space: space, tab, newline, vertical tab, form feed, carriage return.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Everything in ASCII but letters and digits.
NOT_ALPHANUMERIC = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])
NEWLINE = np.arange(256) == 0x0A
LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _P)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, base)]))


_POWERS = _powers(_P, 4 * _SEGMENT)
_INVERSES = _powers(_P_INVERSE, 4 * _SEGMENT)


@dataclass
class Words:
    """Words of a slice of texts: byte spans in ``data``, and each text's range of words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray  # word index at which each text begins; one more than there are texts
    bytes_at: np.ndarray  # byte at which each text begins, likewise

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, one after another, and where each begins.  Null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[at[0]:at[-1]], at - at[0]


def slices(batches: Iterable[pa.RecordBatch], text: str,
           most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each hold about ``most`` bytes, or are a single text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(batch.schema.get_field_index(text))), 0)
        at = np.concatenate([[0], np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)])
        begin = 0
        while begin < len(batch):
            end = max(begin + 1, int(np.searchsorted(at, at[begin] + most, "right")) - 1)
            yield batch.slice(begin, end - begin)
            begin = end


def find_words(texts: pa.Array, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Maximal runs of bytes outside ``separators``, never across two texts."""
    data, at = utf8(texts)
    return find_runs(data, at, ~separators[data])


def find_runs(data: np.ndarray, at: np.ndarray, chosen: np.ndarray) -> Words:
    """Maximal runs of ``chosen`` bytes, never across two texts; texts begin ``at`` these bytes."""
    inside = np.append(chosen, False)
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = at[:-1][at[:-1] < at[1:]]
    first[begins] = inside[begins]
    starts = np.flatnonzero(first)
    last = inside[:-1] & (~inside[1:])
    last[at[1:][at[1:] > at[:-1]] - 1] = inside[at[1:][at[1:] > at[:-1]] - 1]
    return Words(data, starts, np.flatnonzero(last) + 1, np.searchsorted(starts, at), at)


def hash_words(words: Words, fold: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit hash of every word; ``fold`` maps bytes first (``LOWER``: letters A-Z)."""
    values = _BYTE_VALUES if fold is None else _BYTE_VALUES[fold]
    out = np.empty(len(words.starts), np.uint64)
    begin = 0
    while begin < len(out):
        base = int(words.starts[begin])
        end = max(begin + 1, int(np.searchsorted(words.ends, base + _SEGMENT, "right")))
        size = int(words.ends[end - 1]) - base
        part = words.data[base:base + size]
        if size > len(_POWERS) - 1:  # one giant word
            part = part if fold is None else fold[part]
            out[begin] = int.from_bytes(hashlib.blake2b(part, digest_size=8).digest(), "little")
        else:
            sums = np.zeros(size + 1, np.uint64)
            np.cumsum(values[part] * _POWERS[:size], out=sums[1:])
            s, e = words.starts[begin:end] - base, words.ends[begin:end] - base
            out[begin:end] = (sums[e] - sums[s]) * _INVERSES[s] + (e - s).astype(np.uint64)
        begin = end
    return mix(out)


def hash_windows(hashes: np.ndarray, k: int) -> np.ndarray:
    """A hash of each run of ``k`` consecutive words; shorter by ``k - 1`` than ``hashes``."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out, done, power, length = None, 0, hashes, 1
    while length <= k:  # the binary digits of k, low to high
        if k & length:
            shift = np.uint64(pow(_Q, length, 1 << 64))
            out = power[:n] if out is None else out[:n] * shift + power[done:done + n]
            done += length
        if 2 * length <= k:
            power = power[:-length] * np.uint64(pow(_Q, length, 1 << 64)) + power[length:]
        length *= 2
    return mix(out)


def window_starts(words: Words, k: int) -> np.ndarray:
    """Indexes of the words at which a run of ``k`` words of one text begins."""
    return ranges(words.offsets[:-1], np.maximum(words.counts - k + 1, 0))


def ranges(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each ``first`` on, ``sizes`` of them, in one row."""
    return np.repeat(first - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def cover(n: int, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
    """Which of ``n`` words lie in any of the spans."""
    change = np.bincount(starts, minlength=n + 1) - np.bincount(starts + lengths, minlength=n + 1)
    return np.cumsum(change)[:n] > 0


def spell(words: Words, which: np.ndarray, fold: np.ndarray | None = None) -> pa.Array:
    """The words at the indexes ``which`` as strings; ``fold`` maps bytes first."""
    sizes = words.ends[which] - words.starts[which]
    data = words.data[ranges(words.starts[which], sizes)]
    at = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    return pa.LargeStringArray.from_buffers(
        len(which), pa.py_buffer(at), pa.py_buffer(data if fold is None else fold[data])).cast(pa.string())


def per_text(words: Words, flags: np.ndarray) -> np.ndarray:
    """How many words of each text are flagged."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[words.offsets[1:]] - total[words.offsets[:-1]]


def group_equal(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted order of ``keys`` (ties in index order), and where in it each group begins."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    return order, np.flatnonzero(new)


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once.  A plain sort finds them faster than sorting indexes."""
    bits = np.uint64(max(1, int(len(keys)).bit_length()))
    low = (np.uint64(1) << bits) - np.uint64(1)
    packed = np.sort((keys & ~low) | np.arange(len(keys), dtype=np.uint64))
    same = (packed[1:] | low) == (packed[:-1] | low)
    maybe = np.zeros(len(keys), bool)
    maybe[(packed[1:][same] & low).astype(np.int64)] = True
    maybe[(packed[:-1][same] & low).astype(np.int64)] = True
    at = np.flatnonzero(maybe)
    order, first = group_equal(keys[at])
    sizes = np.diff(np.append(first, len(at)))
    out = np.zeros(len(keys), bool)
    out[at[order]] = np.repeat(sizes > 1, sizes)
    return out
