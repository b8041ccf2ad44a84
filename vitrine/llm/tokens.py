"""Token ids of many texts with a public byte-level tokenizer.

The tokenizer never joins a word to the space after it, so a text can be cut before each single space. Most
pieces repeat: each is encoded once and then looked up. New pieces are encoded together as one text, whose ids
are cut again where a token begins with a space.
"""

from __future__ import annotations

import base64
import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The vocabulary in the tokenizer folder: a line for each token, its bytes in base 64 and its id.
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
#: The whole tokenizer in the same folder. It also lists the tokens added to the vocabulary.
TOKENIZER_FILE = "byte_bpe_50k.json"

# How the tokenizer splits a text before it merges bytes, as published with the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Pieces remembered at most; beyond it the memory starts anew. It bounds memory, not the result.
REMEMBERED = 250_000

# Marks a text's first piece, which no space precedes.
_FIRST = "\0"

# A text with one of these, or with an added token, is encoded as a whole: white space other than single spaces and line feeds between
# words, or the mark itself.
_ODD = (
    *("  ", " \n", "\n ", _FIRST),
    *"\t\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000",
    *map(chr, range(0x2000, 0x200B)),
)


def read_vocabulary(folder: str | None = None) -> dict[bytes, int]:
    """The tokens of the vocabulary in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    lines = Path(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE).read_bytes().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line)}


def read_added_tokens(folder: str | None = None) -> dict[str, int]:
    """The tokens that the tokenizer in ``folder`` finds in a text before it splits the rest, and their ids."""
    tokenizer = json.loads(Path(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).read_bytes())
    return {token["content"]: token["id"] for token in tokenizer["added_tokens"]}


class TextEncoder:
    """Encodes texts with a vocabulary. Where a text holds an added token literally, it gets that token's id."""

    def __init__(self, vocabulary: dict[bytes, int], added: dict[str, int]):
        import tiktoken

        self.encoding = tiktoken.Encoding(
            "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary, special_tokens=added
        )
        self.whole = (*_ODD, *added)
        self.after_space = np.zeros(max(vocabulary.values()) + 1, bool)
        self.after_space[[i for token, i in vocabulary.items() if token[:1] == b" "]] = True
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.starts = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _remember(self, pieces: list[str], ids: np.ndarray, lengths: np.ndarray) -> None:
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces))))
        self.starts = np.concatenate((self.starts, self.starts[-1] + np.cumsum(lengths)))
        self.ids = np.concatenate((self.ids, ids))

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces: a text's first and an empty one by itself, all others after a space."""
        single = [p for p in pieces if p[:1] in ("", _FIRST)]
        found = [self.encoding.encode_ordinary(p[1:] if p else " ") for p in single]
        self._remember(single, np.array([i for f in found for i in f], np.uint32), np.array([*map(len, found)], int))
        if joined := [p for p in pieces if p[:1] not in ("", _FIRST)]:
            ids = np.array(self.encoding.encode_ordinary(f" {' '.join(joined)}"), np.uint32)
            self._remember(joined, ids, np.diff(np.flatnonzero(self.after_space[ids]), append=len(ids)))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        if len(self.known) > REMEMBERED:
            self._forget()
        odd = {i for i, text in enumerate(texts) if any(mark in text for mark in self.whole)}
        cut = pc.split_pattern(pa.array(["" if i in odd else _FIRST + t for i, t in enumerate(texts)], "string"), " ")
        pieces = cut.flatten().dictionary_encode()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        if new := [p for p in distinct if p not in self.known]:
            self._learn(new)
        codes = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[pieces.indices.to_numpy()]
        lengths = self.starts[codes + 1] - self.starts[codes]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.starts[codes] - ends[:-1], lengths)]
        cuts = ends[cut.offsets.to_numpy()]
        return [
            np.array(self.encoding.encode(text, allowed_special="all"), np.uint32) if i in odd else ids[cuts[i] : cuts[i + 1]]
            for i, text in enumerate(texts)
        ]
