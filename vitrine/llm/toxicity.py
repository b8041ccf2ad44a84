"""Score texts for toxicity with boosted trees over a few dense features.

The features are rates: insults, insults near a second-person word, disguised insults, capitals, punctuation, and words
of a lexicon that each run learns from the labelled documents, so that it covers their languages. Isotonic regression on
held-back training rows turns the trees' output into a chance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from vitrine.llm.storage import written
from vitrine.llm.words import Words, in_chunks, split_words

#: Common insults in English, German, French and Spanish.
INSULTS = """
airhead arsehole asshole bastard bitch blockhead bonehead brainless buffoon clown coward creep crook cretin
cunt degenerate despicable dickhead dimwit dirtbag disgrace disgusting dork douchebag dumb dumbass dunce filth
filthy fool freak garbage halfwit hateful hypocrite idiot idiotic idiots ignorant imbecile jackass jerk knucklehead
lame laughable loser losers lowlife lunatic maggot miserable moron moronic morons motherfucker nasty numbskull
parasite pathetic pig prick psycho repulsive retard rubbish scum scumbag shameful shit shithead shut sicko simpleton
slut sucker stupid swine thug trash twat twit ugly useless vermin vile wanker weakling weirdo whore worthless wretch
abschaum arschloch blödmann depp dreckig dumm dummkopf ekelhaft hurensohn mistkerl schwachkopf trottel vollidiot
wertlos widerlich wichser connard crétin débile dégoûtant enculé imbécile minable ordure salaud salope stupide
asqueroso basura cabrón escoria estúpido gilipollas idiota imbécil inútil mierda pendejo puta tonto
""".split()

#: Words that address the reader in those languages.
SECOND_PERSON = """you your yours yourself u ur du dich dir dein deine ihr euch euer tu te toi ton ta tes vous votre vos
tú ti tuyo usted ustedes vosotros vuestro""".split()

#: Words between an insult and a second-person word that still count as near.
NEAR = 5
#: Digits and signs that stand for letters in disguised words.
DISGUISES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}

#: From this score on a document counts as toxic.
TOXIC_FROM = 0.3
#: Labelled documents that train the trees and the calibration at most.
TRAINING_ROWS = 20_000

#: A word is learnt if this many toxic documents of the sample hold it, and if the logarithm of how much more often
#: toxic documents hold it than others is as high as this. The commonest are kept up to a number.
LEARNT_FROM, LEARNT_ODDS, MOST_LEARNT = 3, 2.0, 50_000
#: The sample is cut into so many parts. The trees see each part through a lexicon learnt from the others, so that they
#: trust it no more than it deserves on new texts.
FOLDS = 5

FEATURES = [
    "insult_rate", "insults", "near_you_rate", "disguised_rate", "capital_rate", "mark_rate", "log_words",
    "learnt_rate", "learnt_words", "learnt_odds",
]

_LETTERS = bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256))
# Letters in lower case; everything else parts words.
_PLAIN = bytes(ord(chr(b).lower()) if b < 128 and b in _LETTERS else b if b in _LETTERS else 32 for b in range(256))
# The same, with disguises read as letters.
_DISGUISED = bytes(ord(DISGUISES[chr(b)]) if chr(b) in DISGUISES else p for b, p in enumerate(_PLAIN))
_IS_DISGUISE = np.isin(np.arange(256), [ord(c) for c in DISGUISES])


def _hashes(words: Iterable[str]) -> np.ndarray:
    return np.unique(split_words([" ".join(words)]).hashes)


def _are_in(words: Words, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(words.hashes), bool)
    at = np.minimum(np.searchsorted(known, words.hashes), len(known) - 1)
    return known[at] == words.hashes


@dataclass
class Lexicon:
    """Hashes of words in rising order, and how much likelier each is in toxic documents, as a logarithm."""

    words: np.ndarray
    odds: np.ndarray


NOTHING_LEARNT = Lexicon(np.zeros(0, np.uint64), np.zeros(0))


def learn_lexicons(sample: DataFrame) -> list[Lexicon]:
    """A lexicon for each part of ``sample`` (``text``, ``label``, ``fold``), learnt from the others, and one learnt from
    all parts. Only counts of words that several toxic documents hold reach the driver."""

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = 0
            for texts in in_chunks(batch["text"]):
                words = split_words(texts, _PLAIN)
                # Each document counts once for a word.
                held = np.unique(np.stack((words.text_of_words().astype(np.uint64), words.hashes)), axis=1)
                rows = batch.iloc[done : done + len(texts)]
                of = held[0].astype(np.int64)
                found = pd.DataFrame({
                    "word": held[1].view(np.int64), "fold": rows["fold"].to_numpy()[of], "toxic": rows["label"].to_numpy()[of],
                })
                done += len(texts)
                yield found.groupby(["word", "fold"], as_index=False).agg(toxic=("toxic", "sum"), all=("toxic", "size"))

    counts = sample.mapInPandas(count, "word long, fold int, toxic double, all double").groupBy("word")
    by_fold = [F.sum(F.when(F.col("fold") == i, F.col(c)).otherwise(0)) for c in ("toxic", "all") for i in range(FOLDS)]
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.array(*by_fold).alias("folds")).where(F.col("toxic") >= LEARNT_FROM)
    rows = counts.orderBy(F.desc("toxic"), "word").limit(MOST_LEARNT).toPandas()
    sizes = sample.groupBy("fold").agg(F.sum("label").alias("toxic"), F.count("*").alias("all")).toPandas().set_index("fold")
    sizes = sizes.reindex(range(FOLDS), fill_value=0).to_numpy(float)
    if not len(rows):
        return [NOTHING_LEARNT] * (FOLDS + 1)
    held = np.stack(rows["folds"]).reshape(len(rows), 2, FOLDS)
    found = []
    for left_out in range(FOLDS + 1):
        used = np.arange(FOLDS) != left_out
        (toxic, every), (all_toxic, all_documents) = held[:, :, used].sum(2).T, sizes[used].sum(0)
        odds = np.log((toxic + 0.5) / (all_toxic + 1)) - np.log((every - toxic + 0.5) / (all_documents - all_toxic + 1))
        words = rows["word"].to_numpy(np.int64).view(np.uint64)
        learnt = np.flatnonzero((toxic >= LEARNT_FROM) & (odds >= LEARNT_ODDS))
        learnt = learnt[np.argsort(words[learnt])]
        found.append(Lexicon(words[learnt], odds[learnt]))
    return found


def text_features(texts: list[str], lexicon: Lexicon = NOTHING_LEARNT) -> pd.DataFrame:
    """The features of each text."""
    words = split_words(texts, _PLAIN)
    insults = _are_in(words, _hashes(INSULTS))
    positions = np.arange(len(insults))
    of = words.text_of_words()
    # Texts are set apart by more than NEAR, so that only words of the same text are near each other.
    places = positions + of * (NEAR + 1)
    you = places[_are_in(words, _hashes(SECOND_PERSON))]
    found = places[insults]
    near = np.searchsorted(you, found + NEAR, "right") > np.searchsorted(you, found - NEAR)
    near_you = np.zeros(len(insults), bool)
    near_you[positions[insults][near]] = True
    disguised = split_words(texts, _DISGUISED)
    raw = np.frombuffer(b"".join(t.encode("utf-8", "surrogatepass") + b"\n" for t in texts), np.uint8)
    signs = np.concatenate(([0], np.cumsum(_IS_DISGUISE[raw])))
    hidden = _are_in(disguised, _hashes(INSULTS)) & (signs[disguised.ends] > signs[disguised.starts])
    learnt = _are_in(words, lexicon.words)
    # How often a document repeats a learnt word says little, so each counts once for the odds.
    pairs = np.unique(np.stack((of[learnt].astype(np.uint64), words.hashes[learnt])), axis=1)
    of_pairs = pairs[0].astype(np.int64)
    odds = lexicon.odds[np.searchsorted(lexicon.words, pairs[1])]
    total = np.maximum(words.counts, 1)
    count = words.per_text(insults)
    return pd.DataFrame({
        "insult_rate": count / total,
        "insults": count.astype(float),
        "near_you_rate": words.per_text(near_you) / total,
        "disguised_rate": disguised.per_text(hidden) / total,
        "capital_rate": words.per_text((raw >= 65) & (raw <= 90)) / np.diff(words.text_starts),
        "mark_rate": words.per_text((raw == 33) | (raw == 63)) / total,
        "log_words": np.log1p(words.counts),
        "learnt_rate": words.per_text(learnt) / total,
        "learnt_words": np.bincount(of_pairs, minlength=len(texts)).astype(float),
        "learnt_odds": np.bincount(of_pairs, odds, len(texts)),
    })


def with_features(docs: DataFrame, lexicons: list[Lexicon], fold: Column) -> DataFrame:
    """The other columns of ``docs`` and the features of each ``text``, seen through the lexicon number ``fold``."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicons)
    kept = [field for field in docs.schema if field.name != "text"]
    names = [field.name for field in kept]

    def features(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for number, rows in batch.groupby("_lexicon"):
                done = 0
                for texts in in_chunks(rows["text"]):
                    found = text_features(texts, shared.value[number])
                    others = rows[names].iloc[done : done + len(texts)].reset_index(drop=True)
                    done += len(texts)
                    yield pd.concat([others, found], axis=1)

    schema = StructType([*kept, *(StructField(name, DoubleType()) for name in FEATURES)])
    found = docs.withColumn("_lexicon", fold).mapInPandas(features, schema)
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(found)


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``score`` (the chance of being toxic) and ``predicted`` of each document.

    ``labels`` (``doc_id``, ``toxic``) trains the model; missing values are skipped. If it does not hold both
    toxic and other documents, every score is its share of toxic ones, or 0. A missing or empty text is scored
    by its features like any other; repeated rows get equal scores.
    """
    # As a string, because a missing id would turn a column of numbers into floating point numbers.
    docs = docs.select(F.col("doc_id").cast("long").cast("string").alias("doc_id"), F.col("text").cast("string"))
    known = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").cast("string").alias("doc_id"))
    known = known.agg(F.max("toxic").cast("double").alias("label"))
    picked = known.where("label is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    # A bounded number of ids, so they fit on each executor. One text of each, however often its id occurs.
    sample = docs.join(F.broadcast(picked), "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"), F.first("label").alias("label"))
    sample = written(sample.withColumn("fold", F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(FOLDS)).cast("int")))
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    share = sample.agg(F.avg("label")).first()[0] or 0.0
    if share in (0.0, 1.0):
        scored = docs.select(doc_id, F.lit(share).alias("score"))
    else:
        lexicons = learn_lexicons(sample)
        seen = written(with_features(sample, lexicons, F.col("fold")).select("doc_id", "label", "features")).coalesce(4)
        held = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0
        trees = GBTClassifier(maxDepth=3, maxIter=15, stepSize=0.3, seed=1).fit(seen.where(~held))
        raw = vector_to_array("probability")[1]
        held_rows = trees.transform(seen.where(held)).select("label", raw.alias("raw"))
        steps = IsotonicRegression(featuresCol="raw", predictionCol="score").fit(held_rows)
        featured = with_features(docs, lexicons, F.lit(FOLDS))
        scored = steps.transform(trees.transform(featured).select(doc_id, raw.alias("raw")))
    score = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("score")))
    return scored.select("doc_id", score.alias("score"), (score >= TOXIC_FROM).cast("int").alias("predicted"))


def held_out_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """:func:`score_toxicity` without the labels of a quarter of the documents, marked ``held_out``, on which the
    model can therefore be tested."""
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    return score_toxicity(docs, labels.where(~held)).select("doc_id", held.alias("held_out"), "score", "predicted")
