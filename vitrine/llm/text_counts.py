"""Counts that tell prose from junk, for many texts at once."""

from __future__ import annotations

import numpy as np

from vitrine.llm.words import IS_SPACE, SPACE, Words, mix, split_words, windows

#: Characters that prose rarely holds.
SYMBOLS = "#*$%&|<>"


def _bytes_of(characters: str) -> np.ndarray:
    found = np.zeros(256, bool)
    found[list(characters.encode())] = True
    return found


_IS_SYMBOL = _bytes_of(SYMBOLS)
_IS_CAPITAL = _bytes_of("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_IS_MARK = _bytes_of("!?")
_IS_CHARACTER_START = (np.arange(256) & 0xC0) != 0x80


def repeated_words(words: Words) -> np.ndarray:
    """Which words lie in a run of three words that the same text holds twice or more."""
    hashes, first = windows(words, 3)
    keys = mix(hashes + words.text_of_words()[first].astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    runs = first[order[np.concatenate((same, [False])) | np.concatenate(([False], same))]] if len(keys) else first
    marked = np.zeros(len(words.hashes), bool)
    for i in range(3):
        marked[runs + i] = True
    return marked


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    return len(lines) - len(set(lines))


def text_counts(texts: list[str]) -> tuple[Words, dict[str, np.ndarray]]:
    """The words of ``texts`` and, by name, counts with a value for each text."""
    words = split_words(texts)
    return words, {
        "n_words": words.counts,
        "word_chars": words.per_text(_IS_CHARACTER_START[words.data] & ~IS_SPACE[words.data]),
        "n_symbols": words.per_text(_IS_SYMBOL[words.data]),
        "n_dup_lines": np.array([repeated_lines(t) for t in texts], np.int64),
        "n_repeat_words": words.per_text(repeated_words(words)) if len(words.hashes) else words.counts,
        "n_capitals": words.per_text(_IS_CAPITAL[words.data]),
        "n_marks": words.per_text(_IS_MARK[words.data]),
    }
