"""Words of Arrow text columns as 64-bit hashes, computed on UTF-8 bytes with numpy.

Several operators compare documents word by word.  They all need the same first
step: cut each text into words, fold A-Z to lower case and replace every word by
a number.  Doing this on the bytes of a whole Arrow column at once costs a few
nanoseconds a byte and makes no Python object per word.

A word's hash is a polynomial in its byte codes, read off a running sum, so words
of any length take the same few vector operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
WINDOW = 1 << 20  # bytes hashed at once: the working arrays stay near the CPU caches
SLICE = 4 << 20  # bytes of text whose words are held at once

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

#: Words of running text: everything between ASCII white space.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Words without ASCII punctuation: letters, digits and all non-ASCII characters.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits can be used (splitmix64's last steps)."""
    x = x ^ (x >> U64(30))
    x = x * U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


def _byte_codes() -> np.ndarray:
    """A random-looking number for each byte, the same for a letter's two cases."""
    folded = np.arange(256, dtype=U64)
    folded[65:91] += U64(32)
    return mix((folded + U64(1)) * U64(_BASE))


_CODES = _byte_codes()
_powers: list[np.ndarray] = [np.ones(1, U64), np.ones(1, U64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """The first n powers of the hash base and of its inverse."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(n, base, U64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=U64)
    return _powers


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets (one more than texts) and UTF-8 bytes of a string array; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return offsets, np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)


def slices(texts: pa.Array, limit: int = SLICE) -> Iterator[pa.Array]:
    """Consecutive parts of a string array with at most ``limit`` bytes each, or one text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        base = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, base + limit, "right")))
        yield texts.slice(at, stop - at)
        at = stop


def _window_end(data, at: int, offsets, is_word) -> int:
    """Where to end a window that starts at ``at``: near WINDOW bytes on, never inside a word."""
    end = min(at + WINDOW, int(offsets[-1]))
    limit = int(offsets[np.searchsorted(offsets, end)])
    while end < limit and is_word[data[end]]:
        gap = np.flatnonzero(~is_word[data[end : min(end + 4096, limit)]])
        end = end + int(gap[0]) if len(gap) else min(end + 4096, limit)
    return end


def hash_words(texts: pa.Array, is_word: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin (one more than texts).

    ``is_word`` says for each byte whether it belongs to a word.  Null and empty
    texts have no words.
    """
    offsets, data = text_bytes(texts)
    found, begun = [np.zeros(0, U64)], [np.zeros(0, np.int64)]
    at, last = int(offsets[0]), int(offsets[-1])
    while at < last:
        end = _window_end(data, at, offsets, is_word)
        part = data[at:end]
        inside = is_word[part]
        edges = offsets[np.searchsorted(offsets, at, "right") : np.searchsorted(offsets, end)] - at
        first, final = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        first[edges] = inside[edges]
        final[:-1] &= ~inside[1:]
        final[edges - 1] = inside[edges - 1]
        first, final = np.flatnonzero(first), np.flatnonzero(final)
        powers, inverse = _power_tables(len(part))
        sums = np.zeros(len(part) + 1, U64)
        np.cumsum(_CODES[part] * powers[: len(part)], out=sums[1:])
        found.append(mix((sums[final + 1] - sums[first]) * inverse[first]))
        begun.append(first + at)
        at = end
    return np.concatenate(found), np.searchsorted(np.concatenate(begun), offsets)


def combine(words: np.ndarray, n: int) -> np.ndarray:
    """One hash for each run of ``n`` consecutive words, in order; runs may cross texts."""
    if len(words) < n:
        return np.zeros(0, U64)
    last = len(words) - n + 1
    out = words[:last].copy()
    for k in range(1, n):
        out *= U64(_BASE)
        out += words[k : last + k]
    return mix(out)


def owners(bounds: np.ndarray) -> np.ndarray:
    """For each word the index of its text."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def lists(values: pa.Array, counts: np.ndarray) -> pa.Array:
    """An Arrow list array from flat values and the length of each list."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), values)
