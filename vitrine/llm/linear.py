"""A calibrated logistic regression on hashed word and character n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.words import Words, in_chunks, mix, split_words, windows

#: N-grams are hashed to this many bits.
HASH_BITS = 18
#: Characters in a run.
RUN = 4
#: Steps of the fit, its rate, and the pull of the weights towards zero.
STEPS, RATE, SHRINK = 60, 0.5, 1e-5
#: Scales shares of n-grams to a range in which the fit moves well.
SCALE = 10.0

# Documents handled at once in a step of the fit, which bounds its memory beside the features.
_BLOCK = 256


def ngram_slots(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For words, pairs of words and runs of four characters: the text and the hash slot of each.

    A word that follows itself counts as one pair, whatever the word is.
    """
    shift = np.uint64(64 - HASH_BITS)
    texts = words.text_of_words()
    yield texts, (words.hashes >> shift).astype(np.int64)
    pairs, first = windows(words, 2)
    if len(first):
        pairs = np.where(words.hashes[first] == words.hashes[first + 1], np.uint64(0), pairs)
    yield texts[first], (pairs >> shift).astype(np.int64)
    letters = np.frombuffer(words.data.tobytes().decode("utf-8", "surrogatepass").encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = words.per_text((words.data & 0xC0) != 0x80)
    # A run belongs to a text if it ends with the line feed after it or before.
    room = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(letters)) >= RUN
    runs = np.zeros(max(len(letters) - RUN + 1, 0), np.uint64)
    for i in range(RUN):
        runs = runs * np.uint64(0x100000001B3) + letters[i : i + len(runs)]
    room = room[: len(runs)]
    yield np.repeat(np.arange(len(lengths)), lengths)[: len(runs)][room], (mix(runs[room]) >> shift).astype(np.int64)


@dataclass
class HashedScorer:
    """``weights`` of the hash slots, and the ``slope`` and ``offset`` that turn a score into a probability."""

    weights: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def probability(self, words: Words) -> np.ndarray:
        """The chance of label 1 for each text."""
        score = np.zeros(len(words.counts))
        for texts, slots in ngram_slots(words):
            found = np.bincount(texts, minlength=len(score))
            score += np.bincount(texts, self.weights[slots], len(score)) * SCALE / np.maximum(found, 1)
        return 1 / (1 + np.exp(-np.clip(self.slope * score + self.offset, -30, 30)))


def _scores(weights: np.ndarray, cuts: np.ndarray, slots: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The score of each document; its n-grams lie between two ``cuts``."""
    found = [np.zeros(0)]
    for first in range(0, len(cuts) - 1, _BLOCK):
        edges = cuts[first : first + _BLOCK + 1]
        some = slice(edges[0], edges[-1])
        total = np.concatenate(([0.0], np.cumsum(values[some] * weights[slots[some]])))
        found.append(np.diff(total[edges - edges[0]]))
    return np.concatenate(found)


def _fit_logistic(cuts, slots, values, labels, importance) -> np.ndarray:
    """Weights by full-batch gradient steps, each slot at the rate of its own past gradients."""
    size = 1 << HASH_BITS
    weights, squares = np.zeros(size), np.full(size, 1e-12)
    for _ in range(STEPS):
        score = _scores(weights, cuts, slots, values)
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels) * importance
        gradient = SHRINK * weights
        for first in range(0, len(labels), _BLOCK):
            edges = cuts[first : first + _BLOCK + 1]
            some = slice(edges[0], edges[-1])
            gradient += np.bincount(slots[some], values[some] * np.repeat(error[first : first + _BLOCK], np.diff(edges)), size)
        squares += gradient**2
        weights -= RATE * gradient / np.sqrt(squares)
    return weights


def _calibrate(score: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that make the scores fit the observed share of labels, by Newton steps."""
    x = np.stack((score, np.ones_like(score)), 1)
    found = np.array([1.0, 0.0])
    for _ in range(20):
        p = 1 / (1 + np.exp(-np.clip(x @ found, -30, 30)))
        pull = 1e-2 * (found - (1.0, 0.0))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        found = found - np.linalg.solve(curve, x.T @ (p - labels) + pull)
    return max(float(found[0]), 1e-3), float(found[1])


def fit_scorer(sample: DataFrame) -> HashedScorer:
    """Fit a scorer to ``text`` and ``label`` (0 to 1) of a bounded sample; a fifth of it serves to calibrate.

    One task fits the model, so the sample never reaches the driver and a lost executor only repeats that task.

    Both halves of the labels weigh the same in the fit. Without rows, every text scores 0.5.
    """

    def features(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            labels = iter(batch["label"])
            for texts in in_chunks(batch["text"]):
                words = split_words(texts)
                keys, values = [], []
                for of, slots in ngram_slots(words):
                    key, count = np.unique(of << HASH_BITS | slots, return_counts=True)
                    keys.append(key)
                    total = np.bincount(of, minlength=len(texts))
                    values.append(SCALE * count / total[key >> HASH_BITS])
                key, value = np.concatenate(keys), np.concatenate(values).astype(np.float32)
                order = np.argsort(key, kind="stable")
                key, value = key[order], value[order]
                cuts = np.searchsorted(key >> HASH_BITS, np.arange(1, len(texts)))
                slots = np.split((key & ((1 << HASH_BITS) - 1)).astype(np.int32), cuts)
                # As bytes, because the driver would turn arrays into lists of Python numbers.
                yield pd.DataFrame({
                    "label": [next(labels) for _ in texts],
                    "slots": [s.tobytes() for s in slots],
                    "shares": [v.tobytes() for v in np.split(value, cuts)],
                })

    found = (
        sample.select(F.col("text"), F.col("label").cast("double"))
        .mapInPandas(features, "label double, slots binary, shares binary")
        .repartition(1)
        .mapInPandas(_fit_in_task, "weights binary, slope double, offset double")
        .first()
    )
    if found is None:
        return HashedScorer(np.zeros(1 << HASH_BITS))
    return HashedScorer(np.frombuffer(found["weights"], np.float32), found["slope"], found["offset"])


def _fit_in_task(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fit to the features of the whole sample; only the weights go on to the driver."""
    rows = [batch for batch in batches if len(batch)]
    if not rows:
        return
    # The rows' order depends on how Spark dealt them out; sorting makes reruns agree.
    found = pd.concat(rows).sort_values(["shares", "slots", "label"], ignore_index=True)
    labels = found["label"].to_numpy(float)
    cuts = np.concatenate(([0], np.cumsum(found["slots"].map(len) // 4))).astype(np.int64)
    slots = np.frombuffer(b"".join(found.pop("slots")), np.int32)
    values = np.frombuffer(b"".join(found.pop("shares")), np.float32)
    high = labels >= 0.5
    importance = np.where(high, 0.5 / max(high.sum(), 1), 0.5 / max((~high).sum(), 1))
    held = np.arange(len(labels)) % 5 == 0
    weights = _fit_logistic(cuts, slots, values, labels, np.where(held, 0, importance))
    slope, offset = _calibrate(_scores(weights, cuts, slots, values)[held], labels[held])
    yield pd.DataFrame({"weights": [weights.astype(np.float32).tobytes()], "slope": [slope], "offset": [offset]})
