"""Words of many texts at once, as numpy arrays.

A word is a run of characters other than the ASCII white space (space and U+0009 to U+000D). Texts are joined
to one array of UTF-8 bytes, so that hashing words, shingles and character n-grams takes a few array passes
instead of a Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# The characters that separate words, and a byte lookup for them.
SPACE = " \t\n\x0b\x0c\r"
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[ord(c) for c in SPACE]] = True

# Bytes of text handled at once; a longer text is handled alone. It bounds the arrays' memory, not the result.
CHUNK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = np.random.RandomState(7).randint(1, 1 << 62, 256).astype(np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can serve as a hash."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


@dataclass
class Words:
    """``data``: the bytes of all texts, each followed by a line feed. ``text_starts``: where each text begins,
    and the end. ``starts``, ``ends``, ``hashes``: each word. ``first``: each text's first word, and the end."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def per_text(self, marked: np.ndarray) -> np.ndarray:
        """How many bytes, or words, are ``marked`` in each text."""
        edges = self.text_starts if len(marked) == len(self.data) else self.first
        return np.diff(np.concatenate(([0], np.cumsum(marked, dtype=np.int64)))[edges])

    def text_of_words(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)


def split_words(texts: list[str], alike: bytes | None = None) -> Words:
    """Find and hash the words of ``texts``; ``alike`` gives for each byte the one it is read as."""
    encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
    if alike:
        encoded = [e.translate(alike) for e in encoded]
    data = np.frombuffer(b"\n".join([*encoded, b""]), np.uint8)
    text_starts = np.concatenate(([0], np.cumsum([len(e) + 1 for e in encoded], dtype=np.int64))).astype(np.int64)
    space = IS_SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1 if len(data) else np.zeros(0, np.int64)
    if len(data) and not space[0]:
        edges = np.concatenate(([0], edges))
    starts, ends = edges[0::2], edges[1::2]
    # A word's hash is a polynomial in its bytes: a difference of running sums, shifted back to power zero.
    powers = np.full(len(data) + 1, _BASE)
    powers[:1] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers[:-1], out=sums[1:])
    back = np.full(len(data) + 1, _INVERSE)
    back[:1] = 1
    np.multiply.accumulate(back, out=back)
    hashes = mix((sums[ends] - sums[starts]) * back[starts])
    return Words(data, text_starts, starts, ends, hashes, np.searchsorted(starts, text_starts))


def coded_words(words: Words) -> tuple[np.ndarray, pa.Array]:
    """A number for each word, equal where words are equal, and the distinct words in the order of their numbers."""
    lengths = words.ends - words.starts
    edges = np.zeros(len(words.data) + 1, np.int8)
    edges[words.starts] += 1
    edges[words.ends] -= 1
    letters = words.data[np.cumsum(edges[:-1], dtype=np.int8) > 0]
    offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(letters))]
    coded = pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).dictionary_encode()
    return coded.indices.to_numpy().astype(np.int64), coded.dictionary


def in_chunks(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """``texts`` in order, in lists of about :data:`CHUNK_BYTES`; a missing text becomes an empty one."""
    chunk: list[str] = []
    size = 0
    for text in texts:
        text = text if isinstance(text, str) else ""
        if chunk and size + len(text) > CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
        chunk.append(text)
        size += len(text) + 1
    if chunk:
        yield chunk


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``size`` words, and the index of its first word; runs do not leave their text."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * _BASE + words.hashes[i : i + n]
    last_start = np.repeat(words.first[1:] - size, words.counts)[:n]
    first = np.flatnonzero(np.arange(n) <= last_start)
    return mix(total[first]), first
