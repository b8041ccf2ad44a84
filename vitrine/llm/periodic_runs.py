"""Find stretches of text that repeat with a fixed period, and drop their repetitions.

Two places of a text where the same words begin form a maximal pair if the words before them differ and so do the
words after the common stretch. Where the distance of such a pair is at most a third of the common stretch, the pair
covers four periods or more, and from its first word to its last it is exactly a run: no neighbouring word continues
the period, so nothing has to be extended.

Maximal pairs are read from the tree of common prefixes, from its leaves up. Each interval of the sorted suffixes
keeps its places in order, with the class of the word to their left. Where two intervals meet, only neighbouring
places can form a pair at the smallest period, and they count if their left words are of different classes.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.words import Words, coded_words, in_chunks, split_words

#: A run has at least this many words, and at least this many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4

FOUND = "doc_id long, n_words long, starts array<long>, lengths array<long>, periods array<long>, collapsed string"

# The common stretch of a run's pair has at least this many words. Suffixes that share fewer need no tree.
_DEPTH = 4


def _sorted_suffixes(words: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places at which words begin that the same text repeats, sorted by what follows them, and how many words
    each has in common with the place before it (0 if fewer than four).

    Ranks by the next 1, 2, 4, ... words sort the suffixes. A place leaves the sorting once its words are unique.
    """
    n = len(words)
    _, rank = np.unique(texts.astype(np.int64) << 32 | words, return_inverse=True)
    ranks, depth = [rank.astype(np.int32)], 1
    active = repeated = np.arange(n)
    while len(active):
        here = np.append(ranks[-1], -1)
        next_ = here[np.minimum(active + depth, n)]
        order = np.lexsort((next_, here[active]))
        active, group, next_ = active[order], here[active[order]], next_[order]
        at = np.arange(len(active))
        new_group = np.concatenate(([True], group[1:] != group[:-1]))
        new = new_group | np.concatenate(([True], next_[1:] != next_[:-1]))
        if depth == 1:
            refined = np.cumsum(new) - 1
            # Room between ranks, so that a group can be split without renumbering the others.
            refined = np.flatnonzero(new)[refined]
        else:
            refined = group + np.maximum.accumulate(np.where(new, at, 0)) - np.maximum.accumulate(np.where(new_group, at, 0))
        rank = ranks[-1].copy()
        rank[active] = refined
        ranks.append(rank)
        depth *= 2
        size = np.diff(np.append(np.flatnonzero(new), len(active)))
        active = active[np.repeat(size > 1, size)]
        if depth == _DEPTH:
            repeated = active
    if not len(repeated):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    places = repeated[np.argsort(ranks[-1][repeated], kind="stable")]
    a, b = places[:-1].copy(), places[1:].copy()
    common = np.zeros(len(a), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        rank = np.append(ranks[level], -1)
        # Two places can only share a stretch that both have room for, so ranks past the end never match.
        same = (rank[np.minimum(a, n)] == rank[np.minimum(b, n)]) & (a < n) & (b < n)
        step = same << level
        common += step
        a += step
        b += step
    return places, np.concatenate(([0], np.where(common >= _DEPTH, common, 0)))


def _maximal_pairs(places: np.ndarray, common: np.ndarray, left: np.ndarray) -> dict[tuple[int, int], int]:
    """The smallest distance of the maximal pairs that cover each (first word, number of words)."""
    found: dict[tuple[int, int], int] = {}
    meets = np.flatnonzero(common)
    meets = meets[np.argsort(-common[meets], kind="stable")]
    # Each interval of sorted suffixes is known by its first and its last index.
    first_of, last_of = list(range(len(places))), list(range(len(places)))
    members: dict[int, list[int]] = {}
    at, left_word = places.tolist(), left.tolist()
    for meet, shared in zip(meets.tolist(), common[meets].tolist()):
        begin, end = first_of[meet - 1], last_of[meet]
        some = members.pop(begin, None) or [at[begin]]
        more = members.pop(meet, None) or [at[meet]]
        if len(some) > len(more):
            some, more = more, some
        reach = shared // (LEAST_PERIODS - 1)
        for place in some:
            i = bisect_left(more, place)
            for other in more[max(i - 1, 0) : i + 1]:
                distance = abs(place - other)
                if distance <= reach and shared + distance >= LEAST_WORDS and left_word[place] != left_word[other]:
                    stretch = min(place, other), shared + distance
                    found[stretch] = min(found.get(stretch, distance), distance)
        if len(some) * 8 < len(more):
            for place in some:
                insort(more, place)
        else:
            more = sorted(more + some)
        members[begin] = more
        last_of[begin], first_of[end] = end, begin
    return found


def runs_of(words: Words) -> np.ndarray:
    """A row (first word, number of words, period) for each run, in order; words are numbered through all texts."""
    codes, _ = coded_words(words)
    texts = words.text_of_words()
    places, common = _sorted_suffixes(codes, texts)
    left = np.concatenate(([-1], codes[:-1])) if len(codes) else codes
    left[words.first[:-1][words.counts > 0]] = -1
    pairs = _maximal_pairs(places, common, left)
    return np.array(sorted((start, length, period) for (start, length), period in pairs.items()), np.int64).reshape(-1, 3)


def _collapse(words: Words, runs: np.ndarray) -> list[str]:
    """Each text without the words that repeat a run's first period, its words joined by single spaces."""
    change = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change[:-1]) == 0
    # A word's bytes and the one after it, which becomes a space.
    edges = np.zeros(len(words.data) + 1, np.int8)
    edges[words.starts[kept]] += 1
    edges[words.ends[kept] + 1] -= 1
    stays = np.cumsum(edges[:-1], dtype=np.int8) > 0
    data = words.data.copy()
    data[words.ends] = 32
    cuts = np.concatenate(([0], np.cumsum(stays, dtype=np.int64)))[words.text_starts]
    text = data[stays].tobytes()
    return [text[a : max(a, b - 1)].decode("utf-8", "surrogatepass") for a, b in zip(cuts, cuts[1:])]


def find_runs(docs: DataFrame) -> DataFrame:
    """One row per document with its number of words, its runs, and its text without repetitions.

    A run is a stretch of at least six words and four periods that no neighbouring word continues; its smallest period
    counts. Runs are sorted by first word, then period. A missing or empty text has no words and no runs. Repeated rows
    and rows without ``doc_id`` are handled like all others. A text is handled as a whole, with about 300 bytes of
    memory for each word.
    """

    def find(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            doc_ids, done = batch["doc_id"].astype("Int64"), 0
            for texts in in_chunks(batch["text"]):
                words = split_words(texts)
                runs = runs_of(words)
                runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
                of = np.searchsorted(words.first, runs[:, 0], "right") - 1
                cuts = np.searchsorted(of, np.arange(1, len(texts)))
                yield pd.DataFrame({
                    "doc_id": doc_ids.iloc[done : done + len(texts)].array,
                    "n_words": words.counts,
                    "starts": np.split(runs[:, 0] - words.first[of], cuts),
                    "lengths": np.split(runs[:, 1], cuts),
                    "periods": np.split(runs[:, 2], cuts),
                    "collapsed": _collapse(words, runs),
                })
                done += len(texts)

    found = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(find, FOUND)
    runs = F.arrays_zip(F.col("starts").alias("start"), F.col("lengths").alias("length"), F.col("periods").alias("period"))
    return found.select("doc_id", "n_words", runs.alias("runs"), "collapsed")


def run_digests(docs: DataFrame) -> DataFrame:
    """The longest run of each document (ties: the first, then the shortest period), and digests of all its runs and
    of its text without repetitions. Without a run the four columns of the longest are null."""
    found = find_runs(docs)
    line = lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n"))
    order = F.transform("runs", lambda r: F.struct(-r["length"], r["start"].alias("start"), r["period"].alias("period")))
    longest = F.array_min(order)
    length = -longest["col1"]
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        longest["start"].alias("start"),
        length.alias("length"),
        longest["period"].alias("period"),
        (length * 1000).alias("milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select(
        "doc_id", "n_runs", "start", "length", "period", F.expr("milli div period").alias("exponent_milli"),
        "runs_sha256", "collapsed_sha256",
    )
