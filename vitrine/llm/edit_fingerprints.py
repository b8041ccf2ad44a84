"""Fingerprints of texts that stay alike under edits.

A random walk reads a text and holds each character for a random time, which depends on the character and the
time alone. Walks over two texts share that randomness, so they fall back into step soon after an edit, and the
number of edits shows as the number of moments at which the walks show different characters. A fingerprint is
what several walks show at sampled moments, one byte for each.

To find near copies, bytes of the fingerprint are dealt into bands. Texts with an equal band are candidates, and
the share of equal bytes in their fingerprints verifies them.
"""

from __future__ import annotations

import hashlib
import random
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.near_copies import grouped_by_prefix
from vitrine.llm.storage import written
from vitrine.llm.words import CHUNK_BYTES, mix

#: Shared walks, and moments at which each is sampled.
WALKS, SAMPLES = 4, 32
#: Bands of the near-copy search, sampled bytes in each, and the share of equal bytes that confirms a pair.
BANDS, BAND_BYTES, NEAR = 24, 6, 0.7

COMPARED = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)

# The walks' randomness repeats after this many moments.
_PERIOD = 1024
# Texts still walking from which on a step over all of them at once pays.
_FEW_TEXTS = 12
# Documents' characters in a task's piece when neighbours are lined up, and pieces at most.
_PIECE_CHARACTERS, _MOST_PIECES = 4_000_000, 10_000


def _hold_times() -> np.ndarray:
    """How long a walk stays on a character (by its low byte) that it reaches at a moment.

    At each moment a random bit for each character says whether walks on it go on, so walks that are on the same
    character leave it together, whenever they came."""
    goes_on = np.random.RandomState(5).randint(0, 2, (WALKS, 256, _PERIOD)).astype(bool)
    times = np.zeros((WALKS, 256, _PERIOD), np.uint8)
    wait = np.zeros((WALKS, 256), np.int64)
    for moment in [*range(_PERIOD - 1, -1, -1)] * 2:
        wait = np.where(goes_on[:, :, moment], 1, wait + 1)
        times[:, :, moment] = np.minimum(wait, 255)
    return times.astype(np.int32).ravel()


def _sampled_moments() -> list[np.ndarray]:
    """For each sample the moments that it moves to as a walk gets longer.

    A sample falls on each moment of a walk with equal chance, and in a walk of another length most often on the
    same moment. So texts of unlike lengths are compared where both have characters."""
    found = []
    for sample in range(WALKS * SAMPLES):
        rng, moments, end = random.Random(sample), [0], 0
        while end < 1 << 40:
            end = int((end + 1) / (1.0 - rng.random()))
            moments.append(end)
        found.append(np.array(moments))
    return found


_HOLD = _hold_times()
_HOLD_BYTES = [bytes(hold) for hold in _HOLD.astype(np.uint8).reshape(WALKS, -1)]
_MOMENTS = _sampled_moments()


@dataclass
class _Walked:
    """The moments at which walks over several texts reach each character (``reached``, a row for each walk) and end
    (``ends``). Characters at the same place lie side by side: those at place i from ``bounds[i]`` on, each at the
    ``rank`` of its text."""

    reached: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    rank: np.ndarray

    def places(self, text: np.ndarray, walk: np.ndarray, moment: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Where in each ``text`` its ``walk`` is at a ``moment``, up to the place ``last``."""
        first, rank = np.zeros(len(text), np.int64), self.rank[text]
        while (first < last).any():
            middle = (first + last + 1) >> 1
            there = self.reached[walk, self.bounds[middle] + rank] <= moment
            first, last = np.where(there, middle, first), np.where(there, last, middle - 1)
        return first


def _walk(coded: list[np.ndarray], begin: np.ndarray) -> _Walked:
    """Walk over all texts side by side, each from its moments in ``begin`` on.

    The longest texts come first, so those still walking are always at the front. Letters are laid out by their
    place in the text, so that each step reads and writes one stretch of memory."""
    lengths = np.array([len(c) for c in coded], np.int64)
    order = np.argsort(-lengths, kind="stable")
    rank = np.empty(len(coded), np.int64)
    rank[order] = np.arange(len(coded))
    starts = np.concatenate(([0], np.cumsum(lengths)))
    active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
    bounds = np.concatenate(([0], np.cumsum(active)))
    place = np.repeat(np.arange(len(active), dtype=np.int32), active)
    letter = starts.astype(np.int32)[order][np.arange(len(place), dtype=np.int32) - bounds.astype(np.int32)[place]] + place
    letters = np.concatenate([*coded, np.zeros(0, np.uint32)])[letter]
    slots = ((letters ^ (letters >> np.uint32(8))) & np.uint32(255)).astype(np.int32) * _PERIOD
    offsets = (np.arange(WALKS, dtype=np.int32) * 256 * _PERIOD)[:, None]
    now = begin[:, order]
    reached = np.empty((WALKS, len(letter)), np.int32)
    together = int(np.searchsorted(-active, -_FEW_TEXTS, "left"))
    for count, first, end in zip(active[:together].tolist(), bounds.tolist(), bounds[1:].tolist()):
        moment = now[:, :count]
        reached[:, first:end] = moment
        at = moment & (_PERIOD - 1)
        at += slots[first:end]
        at += offsets
        moment += _HOLD.take(at)
    # What is left of the few longest texts is faster one character after the other.
    for text in range(active[together] if together < len(active) else 0):
        letter = bounds[together : lengths[order[text]]] + text
        for walk in range(WALKS):
            hold, start = _HOLD_BYTES[walk], int(now[walk, text])
            steps = accumulate(slots[letter].tolist(), lambda at, slot: at + hold[slot + (at & (_PERIOD - 1))], initial=start)
            moments = np.fromiter(steps, np.int32, len(letter) + 1)
            reached[walk, letter], now[walk, text] = moments[:-1], moments[-1]
    return _Walked(reached, now[:, rank], bounds, rank)


def _samples(ends: np.ndarray) -> np.ndarray:
    """The sampled moments of texts whose walks end at ``ends``, a row for each text."""
    found = [m[np.searchsorted(m, ends[i // SAMPLES] - 1, "right") - 1] for i, m in enumerate(_MOMENTS)]
    return np.stack(found, 1)


def _shown(coded: list[np.ndarray], text: np.ndarray, place: np.ndarray) -> np.ndarray:
    """What a sample shows: the character at a place and the three after it, hashed to a byte."""
    # Three empty characters after each text, so that what is seen at its end does not depend on the next text.
    gap = np.zeros(3, np.uint32)
    spaced = np.concatenate([part for code in coded for part in (code, gap)] or [gap])
    at = np.concatenate(([0], np.cumsum([len(c) + 3 for c in coded]))).astype(np.int64)[text] + place
    run = spaced[at].astype(np.uint64)
    for i in range(1, 4):
        run = run * np.uint64(0x100000001B3) + spaced[at + i]
    return (mix(run) >> np.uint64(56)).astype(np.uint8)


def _same_start(one: np.ndarray, other: np.ndarray) -> int:
    """How many characters two texts have in common before they first differ."""
    both = min(len(one), len(other))
    differ = one[:both] != other[:both]
    return int(differ.argmax()) if differ.any() else both


def fingerprints(texts: list[str], edited: Sequence[str] = ()) -> np.ndarray:
    """A row of bytes for each text; equal texts have equal rows, and an empty text has zeros.

    Rows for ``edited`` follow. Each of them is a version of the text at the same place in ``texts``, and walks over it
    go on from where the two first differ."""
    coded, changed = ([np.frombuffer(t.encode("utf-32-le", "surrogatepass"), np.uint32) for t in ts] for ts in (texts, edited))
    found = np.zeros((len(texts) + len(edited), WALKS * SAMPLES), np.uint8)
    own = _walk(coded, np.zeros((WALKS, len(texts)), np.int32))
    lengths = np.array([len(c) for c in coded], np.int64)
    text, sample = np.nonzero(np.repeat(lengths[:, None] > 0, WALKS * SAMPLES, 1))
    moment = _samples(own.ends)[text, sample]
    found[text, sample] = _shown(coded, text, own.places(text, sample // SAMPLES, moment, lengths[text] - 1))
    if not len(edited):
        return found
    same = np.array([_same_start(a, b) for a, b in zip(coded, changed)], np.int64)
    begin = own.ends[:, : len(edited)].copy()
    inside = np.flatnonzero(same < lengths[: len(edited)])
    begin[:, inside] = own.reached[:, own.bounds[same[inside]] + own.rank[inside]]
    rest = _walk([code[n:] for code, n in zip(changed, same)], begin)
    lengths = np.array([len(c) for c in changed], np.int64)
    text, sample = np.nonzero(np.repeat(lengths[:, None] > 0, WALKS * SAMPLES, 1))
    walk, moment = sample // SAMPLES, _samples(rest.ends)[text, sample]
    before = moment < begin[walk, text]
    place = np.empty(len(text), np.int64)
    for part, walked, skipped, count in ((before, own, same * 0, same), (~before, rest, same, lengths - same)):
        of = text[part]
        place[part] = skipped[of] + walked.places(of, walk[part], moment[part], count[of] - 1)
    found[len(texts) + text, sample] = _shown(changed, text, place)
    return found


def _lined_up(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` in pieces sorted by ``doc_id``, each ending with the first document of the next one
    (``ahead``), so that a task sees the successor of each document. Texts are shuffled once."""
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("at", F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf"))))
    characters = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    pieces = int(min(_MOST_PIECES, characters // _PIECE_CHARACTERS + 1))
    shares = [i / pieces for i in range(1, pieces)]
    ids = docs.select(F.col("doc_id").cast("double").alias("at"))
    # A missing id is at minus infinity, in the first piece.
    inner = set(ids.approxQuantile("at", shares, 0.2 / pieces)) if shares else set()
    cuts = [float("-inf"), *sorted(inner), float("inf")]
    if len(cuts) > 2:
        rows = Bucketizer(splits=cuts, inputCol="at", outputCol="piece").transform(rows)
    else:
        rows = rows.withColumn("piece", F.lit(0.0))
    # A row for each piece: its first document, which the piece before it also needs.
    firsts = rows.groupBy("piece").agg(F.min("at").alias("at")).orderBy("piece").collect()
    before = [(row["at"], firsts[i - 1]["piece"]) for i, row in enumerate(firsts)]
    needed = docs.sparkSession.createDataFrame(before, "at double, before double")
    places = F.array_compact(F.array(
        F.struct("piece", F.lit(False).alias("ahead")),
        F.when(F.col("before").isNotNull(), F.struct(F.col("before").alias("piece"), F.lit(True).alias("ahead"))),
    ))
    return (
        rows.join(F.broadcast(needed), "at", "left")
        .select("doc_id", "text", F.explode(places).alias("place"))
        .select("place.piece", "place.ahead", "doc_id", "text")
        .repartition("piece")
        .sortWithinPartitions("piece", "ahead", "doc_id", "text")
    )


def end_replaced(text: str, after: str) -> str:
    """``text`` with its last quarter replaced by as many characters from the start of ``after``."""
    cut = len(text) // 4
    return text[: len(text) - cut] + after[:cut]


def fingerprint_with_successor(docs: DataFrame, edit: Callable[[str, str], str] = end_replaced) -> DataFrame:
    """Fingerprint each text and what ``edit`` makes of it and the next document's text.

    Documents follow each other by ``doc_id``, the last one by the first; missing ids come first, and equal ids
    follow by text. A missing text counts as empty. Gives ``doc_id``, ``n_chars``, ``edited_sha256``, both
    fingerprints in hexadecimal digits, and how alike the text's is to the edited text's and to the next text's.
    """

    def pairs(batches: Iterable[pd.DataFrame]) -> Iterator[tuple]:
        """Each document with its successor. Of several rows ahead, only the first counts."""
        held = None
        for batch in batches:
            doc_ids = batch["doc_id"].astype("Int64")
            for piece, ahead, doc_id, text in zip(batch["piece"], batch["ahead"], doc_ids, batch["text"]):
                if held and held[0] == piece:
                    yield held[1], held[2], text
                held = None if ahead else (piece, doc_id, text)

    def compare(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[tuple] = []
        size = 0
        for pair in pairs(batches):
            waiting.append(pair)
            size += len(pair[1])
            if size > 4 * CHUNK_BYTES:
                yield result(waiting)
                waiting, size = [], 0
        if waiting:
            yield result(waiting)

    def result(found: list[tuple]) -> pd.DataFrame:
        texts = [text for _, text, _ in found]
        following = [after for _, _, after in found]
        edited = [edit(text, after) for text, after in zip(texts, following)]
        marks = fingerprints([*texts, following[-1]], edited)
        own, changed = marks[: len(texts)], marks[len(texts) + 1 :]
        # The successor of a row is the next row, but for the last and where a piece ends.
        after = marks[1 : len(texts) + 1].copy()
        for i in range(len(texts) - 1):
            if following[i] is not texts[i + 1]:
                after[i] = fingerprints([following[i]])[0]
        return pd.DataFrame({
            "doc_id": pd.array([doc_id for doc_id, _, _ in found], "Int64"),
            "n_chars": [len(t) for t in texts],
            "edited_sha256": [hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in edited],
            "fingerprint": [row.tobytes().hex() for row in own],
            "edited_fingerprint": [row.tobytes().hex() for row in changed],
            "near_edited": (own == changed).mean(1),
            "near_next": (own == after).mean(1),
        })

    return _lined_up(docs).mapInPandas(compare, COMPARED)


def near_copy_classes(marked: DataFrame) -> DataFrame:
    """``marked`` with a column ``class_id``, the smallest ``doc_id`` among a row's near copies, from rows with
    ``doc_id`` and ``fingerprint``. Equal fingerprints are one candidate however often they occur."""
    # Written and shuffled as bytes, which take half the room of their hexadecimal digits.
    digits = [c for c in ("edited_sha256", "fingerprint", "edited_fingerprint") if c in marked.columns]
    columns = [F.lower(F.hex(c)).alias(c) if c in digits else F.col(c) for c in marked.columns]
    marked = written(marked.withColumn("node", F.xxhash64("fingerprint")).withColumns({c: F.unhex(c) for c in digits}))
    nodes = marked.groupBy("node", F.col("fingerprint").alias("signature")).agg(F.min("doc_id").alias("first_id"))
    nodes = written(nodes)
    deal = np.random.RandomState(3)
    bands = []
    for band in range(BANDS):
        picked = deal.permutation(WALKS * SAMPLES)[:BAND_BYTES]
        bands.append(F.xxhash64(F.lit(band), *(F.substring("signature", int(i) + 1, 1) for i in picked)))
    nodes = nodes.withColumn("prefixes", F.array(*bands))
    groups = grouped_by_prefix(nodes, joins_from=NEAR, leads_below=NEAR, leaders_join_from=NEAR)
    found = nodes.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    classes = found.groupBy("root").agg(F.min("first_id").alias("class_id"))
    of_node = found.select("node", "root").join(classes, "root").select("node", "class_id")
    return marked.join(of_node, "node").select(*columns, "class_id")
