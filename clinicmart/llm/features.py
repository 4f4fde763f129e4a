"""Hashed n-grams of many texts at once, as numpy arrays.

Texts arrive as Arrow string columns; their bytes are hashed in place, so no
Python object is made for a word or a character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text, and texts, that are hashed together.
SLICE_BYTES, SLICE_ROWS = 1 << 19, 256

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {}

# What a byte belongs to: 0 white space, 1 punctuation, 2 part of a word.
BYTE_CLASS = np.ones(256, "u1")
BYTE_CLASS[[9, 10, 11, 12, 13, 32]] = 0
BYTE_CLASS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 2
BYTE_IS_LETTER = (BYTE_CLASS == 2) & ~np.isin(np.arange(256), np.arange(48, 58))


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, SLICE_BYTES * 2), base, "u8")
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit hashes, low bits included."""
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


def text_slices(
    texts: pa.Array, most_bytes: int = SLICE_BYTES, most_rows: int = SLICE_ROWS
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Runs of whole texts: their rows, their bytes, and where each begins and the last ends.
    ``texts`` has no nulls."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], "i8")[texts.offset : texts.offset + len(texts) + 1]
    content = np.frombuffer(texts.buffers()[2] or b"", "u1")
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most_bytes, "right")) - 1)
        end = min(end, row + most_rows)
        yield slice(row, end), content[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_ngrams(content: np.ndarray, bounds: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of 1 to ``longest`` words, and the text each is from.

    A word is a run of letters and digits or a run of punctuation.  A word that
    repeats the one before it gives a shared n-gram of its own, whatever the word.
    """
    kind = BYTE_CLASS[content]
    edge = np.ones(len(content) + 1, bool)
    edge[1:-1] = kind[1:] != kind[:-1]
    edge[bounds] = True
    edges = np.flatnonzero(edge)
    begin, end = edges[:-1], edges[1:]
    begin, end = begin[kind[begin] > 0], end[kind[begin] > 0]
    total = np.concatenate([np.zeros(1, "u8"), np.cumsum((content + np.uint64(1)) * powers(_BASE, len(content)))])
    word = mixed((total[end] - total[begin]) * powers(_INVERSE, len(content) + 1)[begin])
    owner = np.searchsorted(bounds, begin, "right") - 1
    hashes, owners, run = [word], [owner], word
    for n in range(1, longest):
        run = mixed(run[:-1] * np.uint64(3) + word[n:])
        run[word[n:] == word[n - 1 : -1]] = n
        same = owner[n:] == owner[:-n]
        hashes.append(run[same])
        owners.append(owner[n:][same])
    return np.concatenate(hashes), np.concatenate(owners)


def letter_ngrams(content: np.ndarray, bounds: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of 1 to ``longest`` bytes, and the text each is from.

    Whatever stands between letters counts as one space.
    """
    content = np.where(BYTE_IS_LETTER[content], content, 32)
    kept = np.ones(len(content), bool)
    kept[1:] = (content[1:] != 32) | (content[:-1] != 32)
    content, bounds = content[kept], np.concatenate([[0], np.cumsum(kept)])[bounds]
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    run = content.astype("u8") + np.uint64(1)
    hashes, owners = [mixed(run)], [owner]
    for n in range(1, longest):
        run = run[:-1] * np.uint64(257) + content[n:] + np.uint64(1)
        same = owner[n:] == owner[:-n]
        hashes.append(mixed(run[same]))
        owners.append(owner[n:][same])
    return np.concatenate(hashes), np.concatenate(owners)
