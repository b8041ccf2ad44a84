"""A quality classifier that needs no labelled documents.

Simple heuristics vote on each document: good, bad or no opinion. They overlap and err. Expectation-maximisation
over how often each combination of votes occurs estimates each heuristic's accuracy and, with it, the chance
that a document with these votes is good. Those chances label a sample on which a hashed linear model is trained;
the model then judges every document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.linear import HashedScorer, fit_scorer
from vitrine.llm.text_counts import text_counts
from vitrine.llm.words import in_chunks, split_words

#: Heuristics by name: the count that they look at, what it is a share of, and the shares up to which a text
#: counts as good and from which it counts as bad. Between them, or in texts of under ten words, they abstain.
HEURISTICS = {
    "symbols": ("n_symbols", "word_chars", 0.01, 0.05),
    "repetition": ("n_repeat_words", "n_words", 0.15, 0.5),
    "capitals": ("n_capitals", "word_chars", 0.08, 0.3),
    "exclamations": ("n_marks", "n_words", 0.05, 0.3),
    "repeated_lines": ("n_dup_lines", "n_words", 0.005, 0.03),
    "long_words": ("word_chars", "n_words", 8.0, 14.0),
}
LEAST_WORDS = 10

#: Sampled documents that the model is trained on at most.
TRAINING_ROWS = 3000
#: Documents whose chance of being good is lower are rejected.
KEEP_FROM = 0.3


def votes(counts: dict[str, np.ndarray]) -> np.ndarray:
    """A row for each text, a column for each heuristic: 1 good, 0 bad, -1 no opinion."""
    found = []
    for part, whole, good, bad in HEURISTICS.values():
        share = counts[part] / np.maximum(counts[whole], 1)
        vote = np.where(share <= good, 1, np.where(share >= bad, 0, -1))
        found.append(np.where(counts["n_words"] < LEAST_WORDS, -1, vote))
    return np.stack(found, 1).astype(np.int8)


def estimate_accuracies(patterns: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """From distinct vote ``patterns`` and how often each occurs: the chance that a text with a pattern is good,
    and a row for good texts and one for each kind of junk with each heuristic's chance to vote good, if it votes.

    Junk comes in kinds, each of which one or a few heuristics see while the others call it good. With a single
    class for all junk they would seem to contradict each other, so each heuristic starts a class of its own.
    """
    voted, good, bad = patterns >= 0, patterns == 1, patterns == 0
    share = np.concatenate((~bad.any(1, keepdims=True), bad / np.maximum(bad.sum(1, keepdims=True), 1)), 1)
    for _ in range(100):
        weight = (share * times[:, None]).T
        accuracies = (weight @ good + 0.1) / (weight @ voted + 0.2)
        likelihood = good @ np.log(accuracies).T + bad @ np.log(1 - accuracies).T
        likelihood += np.log((weight.sum(1) + 0.5) / (times.sum() + 0.5 * len(weight)))
        share = np.exp(likelihood - likelihood.max(1, keepdims=True))
        share /= share.sum(1, keepdims=True)
    return share[:, 0], accuracies


def train_from_heuristics(docs: DataFrame, most: int = TRAINING_ROWS) -> HashedScorer:
    """Fit the linear model. The votes of all documents are counted; at most ``most`` train the model."""

    def vote(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for texts in in_chunks(batch["text"]):
                found = votes(text_counts(texts)[1])
                yield pd.DataFrame({"pattern": [row.tobytes() for row in found]})

    texts = docs.select(F.col("text").cast("string"))
    # At most three votes to the power of the number of heuristics rows come back.
    counted = texts.mapInPandas(vote, "pattern binary").groupBy("pattern").count().orderBy("pattern").toPandas()
    if counted.empty:
        return HashedScorer(np.zeros(1 << 18))
    patterns = np.frombuffer(b"".join(counted["pattern"]), np.int8).reshape(len(counted), -1)
    times = counted["count"].to_numpy(float)
    posterior, _ = estimate_accuracies(patterns, times)
    chances = {bytes(p): float(c) for p, c in zip(counted["pattern"], posterior)}
    # A class that is rare is sampled at a higher rate, so that the model sees enough of both.
    sizes = [max(times @ (posterior < 0.5), 1.0), max(times @ (posterior >= 0.5), 1.0)]
    rates = [min(1.0, most / 2 / size) for size in sizes]

    def sample(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            picks = iter(batch["pick"])
            for texts in in_chunks(batch["text"]):
                # Only texts that may be picked under either rate need their votes counted.
                some = [(t, p) for t, p in zip(texts, picks) if p < max(rates)]
                if some:
                    labels = [chances[row.tobytes()] for row in votes(text_counts([t for t, _ in some])[1])]
                    shares = [p / rates[label >= 0.5] for (_, p), label in zip(some, labels)]
                    rows = [(t, label, share) for (t, _), label, share in zip(some, labels, shares) if share < 1]
                    yield pd.DataFrame(rows, columns=["text", "label", "share"])

    # A hash picks the documents, so that reruns agree. With the id in it, copies of a text are picked one by one.
    pick = (F.pmod(F.xxhash64(F.col("text").cast("string"), "doc_id"), F.lit(1 << 30)) / (1 << 30)).alias("pick")
    picked = docs.select(F.col("text").cast("string"), pick)
    picked = picked.mapInPandas(sample, "text string, label double, share double")
    # Chance, or copies with the same id, may pick too many. Both classes then lose the same share.
    return fit_scorer(picked.orderBy("share").limit(most).select("text", "label"))


def good_chance(docs: DataFrame, model: HashedScorer, name: str = "quality") -> DataFrame:
    """``docs`` with a column ``name``: each text's chance of being good, 0 where it has no words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found = [np.zeros(0)]
            for texts in in_chunks(batch):
                words = split_words(texts)
                found.append(np.where(words.counts > 0, shared.value.probability(words), 0.0))
            yield pd.Series(np.concatenate(found))

    return docs.withColumn(name, F.pandas_udf(score, "double")(F.col("text").cast("string")))


def classify_quality(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``quality`` and ``kept`` of each document.

    Texts without words, missing ones included, are rejected. Repeated rows get equal results, rows without
    ``doc_id`` are judged like others, and an empty table gives no rows.
    """
    scored = good_chance(docs.select("doc_id", "text"), train_from_heuristics(docs))
    return scored.select("doc_id", "quality", (F.col("quality") >= KEEP_FROM).alias("kept"))
