"""Keep or reject documents by fixed rules and a calibrated n-gram model.

The rules reject texts that are too short or repeat themselves. A logistic regression on hashed word and
character n-grams, trained on labelled documents, judges the rest against a fixed threshold.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.linear import HashedScorer, fit_scorer
from vitrine.llm.text_counts import text_counts
from vitrine.llm.words import in_chunks

#: A text needs this many words, and at most this share of them in repeated runs of three.
LEAST_WORDS, MOST_REPEATED = 50, 0.5
#: A document is kept from this chance of good quality on.
KEEP_FROM = 0.3
#: Labelled documents of each quality that the model is trained on at most.
TRAINING_ROWS = 1000

COLUMNS = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, quality double"
)


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> DataFrame:
    """``text`` and ``label`` of at most ``most`` documents of each ``quality``, picked by a hash of their id."""
    picked = None
    for quality in (0, 1):
        ids = labels.where(F.col("quality") == quality).select("doc_id", F.col("quality").alias("label"))
        some = ids.where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        picked = some if picked is None else picked.unionByName(some)
    # At most two thousand ids, so they fit on each executor.
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "label")


def train_quality_model(docs: DataFrame, labels: DataFrame) -> HashedScorer:
    """A scorer of the chance that a text has ``quality`` 1."""
    return fit_scorer(labelled_sample(docs, labels))


def apply_quality_rules(docs: DataFrame, model: HashedScorer) -> DataFrame:
    """One row per document with its counts, whether the rules reject it, and whether it is kept.

    A missing or empty text has no words and fails the rules. Repeated rows and rows without ``doc_id`` are
    judged like all others.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [c.split()[0] for c in COLUMNS.split(", ")]

    def judge(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            doc_ids, done = batch["doc_id"].astype("Int64"), 0
            for texts in in_chunks(batch["text"]):
                words, counts = text_counts(texts)
                failed = (counts["n_words"] < LEAST_WORDS) | (
                    counts["n_repeat_words"] > MOST_REPEATED * counts["n_words"]
                )
                quality = shared.value.probability(words)
                found = {"doc_id": doc_ids.iloc[done : done + len(texts)].array, **counts, "quality": quality}
                done += len(texts)
                yield pd.DataFrame(found | {"base_failed": failed, "kept": ~failed & (quality >= KEEP_FROM)})[names]

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(judge, COLUMNS)
