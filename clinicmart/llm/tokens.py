"""Token ids of whole texts, with the ids of frequent words kept between texts.

Texts are cut where no vocabulary here joins, all at once on their bytes.  Equal
pieces are encoded once, and the ids of a text are those of its pieces in a row.
"""

from __future__ import annotations

import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa

from clinicmart.llm.features import text_slices

# Pieces whose ids a Python worker keeps; beyond that it starts anew.
KEPT_PIECES = 1_000_000
# Bytes of one text that are cut together.
BLOCK_BYTES = 8 << 20

# Byte-level vocabularies write each byte as one printable character: itself
# where it is one in Latin-1, else the next one from U+0100 on.
_HIDDEN_BYTES = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 255 and b != 173)]
_BYTES_AS_TEXT = {b: 256 + n for n, b in enumerate(_HIDDEN_BYTES) if b != ord("\n")}

_BYTES = np.arange(256)
_SPACE = np.isin(_BYTES, [9, 10, 11, 12, 13, 32])
_LETTER = (_BYTES < 128) & np.array([chr(b).isalpha() for b in _BYTES])
# ASCII punctuation but for the apostrophe, which contractions join to letters.
_MARK = (_BYTES > 32) & (_BYTES < 127) & (_BYTES != ord("'")) & np.array([not chr(b).isalnum() for b in _BYTES])
# First bytes of UTF-8 characters of two bytes that are letters in lower case too, all but two of C3.
_LETTER_PAGE = np.isin(_BYTES, [0xC3, 0xC5, 0xD0, 0xD1])
_NO_LETTER = np.isin(_BYTES, [0x97, 0xB7])
_WIDE_SPACE = re.compile(rb"\xC2[\x85\xA0]|\xE1\x9A\x80|\xE2\x80[\x80-\x8A\xA8\xA9\xAF]|\xE2\x81\x9F|\xE3\x80\x80")
_WORD_END = re.compile(rb"[!-~] ")


def cuts(content: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where the texts in ``content`` may be cut, ``bounds`` and the end included.

    A space belongs to the word after it, and of a run of white space before a
    word only the last character stands apart.  Letters and ASCII punctuation
    part from each other.
    """
    space, mark, letter = _SPACE[content], _MARK[content], _LETTER[content]
    solid = ~space
    if np.isin(content, [0xC2, 0xE1, 0xE2, 0xE3]).any():
        for found in _WIDE_SPACE.finditer(content):
            solid[found.start() : found.end()] = False
    before_word = np.zeros(len(content), bool)
    before_word[:-1] = space[:-1] & solid[1:]
    before_word[bounds[1:-1] - 1] = False
    wide = np.zeros(len(content), bool)
    wide[1:] = _LETTER_PAGE[content[:-1]] & ~((content[:-1] == 0xC3) & _NO_LETTER[content[1:]])
    cut = np.zeros(len(content) + 1, bool)
    cut[1:-1] = space[1:] & (solid[:-1] | before_word[1:])
    cut[1:-1] |= before_word[:-1] & (content[:-1] != 32)
    cut[1:-1] |= (letter | wide)[:-1] & mark[1:] | mark[:-1] & letter[1:]
    cut[bounds] = True
    return np.flatnonzero(cut)


def _with_breaks(content: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """``bounds`` with further ones at word ends inside very long texts."""
    out = [bounds]
    for a, b in zip(bounds[:-1][np.diff(bounds) > BLOCK_BYTES].tolist(), bounds[1:][np.diff(bounds) > BLOCK_BYTES].tolist()):
        while b - a > BLOCK_BYTES and (found := _WORD_END.search(content, a + BLOCK_BYTES, b)):
            a = found.start() + 1
            out.append([a])
    return np.sort(np.concatenate(out))


class WordTokenizer:
    """Encodes texts with a file of the ``tokenizers`` library, unseen pieces only."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a Spark task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.drops_space = not self.tokenizer.encode(" ", add_special_tokens=False).ids
        self._forget()

    def _forget(self) -> None:
        """``ids`` from ``starts[k]`` to ``starts[k + 1]`` are those of piece ``k`` of ``known``."""
        self.known, self.ids, self.starts = pa.array([b""]), np.zeros(0, "<u4"), np.zeros(2, "i8")

    def _learn(self, pieces: list[bytes]) -> None:
        """Adds unseen ``pieces``: runs of letters go to the model at once, all else through the whole tokenizer."""
        texts = [piece.decode() for piece in pieces]
        if self.drops_space:
            texts = [text.strip(" ") for text in texts]
        found = self._letters([text for text in texts if text[text[:1] == " " :].isalpha()])
        rest = [text for text in texts if text not in found]
        found.update(zip(rest, (e.ids for e in self.tokenizer.encode_batch_fast(rest, add_special_tokens=False))))
        ids = [found[text] for text in texts]
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum([len(some) for some in ids])])
        self.ids = np.concatenate([self.ids, np.array(list(chain.from_iterable(ids)), "<u4")])

    def _letters(self, words: list[str]) -> dict[str, list[int]]:
        """The ids of runs of letters, but for those that normalise to more than letters."""
        tokenize, found = self.tokenizer.model.tokenize, {}
        for ascii_only in (True, False):
            some = [word for word in words if word.isascii() == ascii_only]
            written = "\n".join(some)
            if self.tokenizer.normalizer:
                written = self.tokenizer.normalizer.normalize_str(written).replace(" ", "\n")
            symbols = written.replace(" ", chr(_BYTES_AS_TEXT[32]))
            if not ascii_only:
                symbols = written.encode().decode("latin-1").translate(_BYTES_AS_TEXT)
            for word, text, piece in zip(some, written.split("\n"), symbols.split("\n")):
                if ascii_only or text.lstrip(" ").isalpha():
                    found[word] = [token.id for token in tokenize(piece)]
        return found

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text as little-endian unsigned 32-bit integers.  ``texts`` has no nulls."""
        out = []
        for _, content, bounds in text_slices(texts, BLOCK_BYTES, len(texts)):
            parts, kept = _with_breaks(content, bounds), []
            for a, b in self._blocks(parts):
                kept.append(self._encode_block(content[parts[a] : parts[b]], parts[a : b + 1] - parts[a]))
            found = [part for some in kept for part in some]
            if len(parts) > len(bounds):
                first = np.searchsorted(parts, bounds[:-1]).tolist() + [len(found)]
                found = [np.concatenate(found[a:b]) for a, b in zip(first, first[1:])]
            out += found
        return out

    @staticmethod
    def _blocks(parts: np.ndarray) -> list[tuple[int, int]]:
        """Neighbouring parts that are encoded together."""
        block = (parts[:-1] - parts[0]) // BLOCK_BYTES
        first = [*np.flatnonzero(np.diff(block, prepend=-1)).tolist(), len(parts) - 1]
        return list(zip(first, first[1:]))

    def _encode_block(self, content: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
        if not len(content):
            return [np.zeros(0, "<u4")] * (len(bounds) - 1)
        if len(self.known) > KEPT_PIECES:
            self._forget()
        edges = cuts(content, bounds)
        pieces = pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(edges.astype("i4")), pa.py_buffer(content)])
        # Known pieces come first, so they keep their numbers and new ones follow.
        pieces = pa.chunked_array([self.known, pieces]).dictionary_encode().chunk(1)
        if len(pieces.dictionary) > len(self.known):
            self._learn(pieces.dictionary[len(self.known) :].to_numpy(zero_copy_only=False).tolist())
            self.known = pieces.dictionary
        number = pieces.indices.to_numpy()
        starts = self.starts[number]
        size = self.starts[number + 1] - starts
        ends = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.repeat(starts - ends[:-1], size) + np.arange(ends[-1])]
        return np.split(ids, ends[np.searchsorted(edges, bounds[1:-1])])


_loaded: dict[str, WordTokenizer] = {}


def word_tokenizer(path: str) -> WordTokenizer:
    """This process's tokenizer for a file; Spark reuses its Python workers."""
    if path not in _loaded:
        _loaded[path] = WordTokenizer(path)
    return _loaded[path]
