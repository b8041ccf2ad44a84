"""Mine phrases whose words go together more often than apart, from exact counts of all phrases of a language.

The counts come from a suffix tree over words, cut off at the depth of the longest phrase, that no task ever holds as
a whole. The places at which phrases begin are dealt into groups by their first word; a first word too common for one
group is extended by the next word, and so on. Each group fits a memory budget and builds its own part of the tree.
Its leaves are the stretches of words at those places, and a phrase's count is the total of the leaves below it.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.storage import written
from vitrine.llm.words import CHUNK_BYTES, Words, coded_words, in_chunks, mix, split_words

#: Words of the longest phrase, and occurrences from which a phrase is a candidate.
MOST_WORDS, LEAST_COUNT = 4, 30
#: A phrase is dropped if a longer one accounts for this percentage of its occurrences.
COVERED = 80
#: Phrases returned for each language.
BEST = 2000
#: Places at which phrases begin that a group of the tree holds on average; a task handles one group at a time.
GROUP_PLACES = 1_000_000
#: Share of the documents whose words tell which beginnings are too common for one group. It only decides how the work
#: is dealt out; every count covers all documents.
SAMPLED = 1 / 16

#: Language of documents without one.
NO_LANGUAGE = "und"

# Bytes that end a stretch of words, and those that part words within it.
_BREAKS = b".,;:!?\n\x0b\x0c\r"
_BREAK = re.compile(f"[{_BREAKS.decode()}]")
_CLEAN = bytes(10 if b in _BREAKS else b + 32 if 65 <= b <= 90 else b for b in range(256))
# Places that a worker gathers before it counts equal ones and sends them on.
_PLACES_AT_ONCE = 1_000_000

_BLOCKS = "part long, lang string, words binary, codes binary, counts binary"
_NODES = "lang string, phrase string, n_words int, f long, before array<long>"
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _stretches(texts: list[str]) -> tuple[np.ndarray, pa.Array]:
    """For each word of ``texts`` the codes of it and the words after it, -1 beyond a break, and the words by code."""
    words = split_phrases(texts)
    codes, distinct = coded_words(words)
    breaks = np.cumsum(words.data == 10)[words.starts] if len(codes) else codes
    found = np.full((len(codes), MOST_WORDS), -1, np.int32)
    for i in range(MOST_WORDS):
        end = len(codes) - i
        found[:end, i] = np.where(breaks[i:] == breaks[:end], codes[i:], -1)
    return found, distinct


def split_phrases(texts: list[str]) -> Words:
    """The words of ``texts`` in lower case (A to Z only), parted by spaces, tabs and breaks."""
    return split_words(texts, _CLEAN)


def _unique_rows(rows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different ``rows`` and the total of their ``counts``."""
    if not len(rows):
        return rows, counts
    order = np.lexsort(rows.T[::-1])
    rows = rows[order]
    new = np.flatnonzero(np.concatenate(([True], (rows[1:] != rows[:-1]).any(1))))
    return rows[new], np.add.reduceat(counts[order], new)


def _word_hashes(words: np.ndarray) -> np.ndarray:
    """A hash for each word and, at the end, for the code -1."""
    return np.append(pd.util.hash_array(words.astype(object), categorize=False), np.uint64(1))


def _beginnings(rows: np.ndarray, hashes: np.ndarray, lang: str) -> Iterator[np.ndarray]:
    """Hashes of the first one, two, ... words of each row."""
    found = np.full(len(rows), pd.util.hash_array(np.array([lang], object))[0])
    for i in range(MOST_WORDS):
        found = mix(found * _STEP + hashes[rows[:, i]])
        yield found


def _cut_at_breaks(texts: Iterable[str]) -> Iterator[str]:
    """``texts``, the very long ones in pieces, since no phrase goes on beyond a break."""
    for text in texts:
        begin = 0
        while len(text) - begin > CHUNK_BYTES and (found := _BREAK.search(text, begin + CHUNK_BYTES)):
            yield text[begin : found.end()]
            begin = found.end()
        yield text[begin:]


def _gathered(batches: Iterable[pd.DataFrame]) -> Iterator[tuple[str, np.ndarray, np.ndarray, np.ndarray]]:
    """Language, words, different stretches of words and their counts, for many texts at a time."""
    waiting: dict[str, list] = {}
    size = 0

    def flush():
        for lang, parts in waiting.items():
            words = pa.chunked_array([distinct for _, distinct in parts]).combine_chunks().dictionary_encode()
            shifts = np.cumsum([0, *(len(distinct) for _, distinct in parts)])
            recode = np.append(words.indices.to_numpy(), -1).astype(np.int32)
            rows = np.concatenate([np.where(r < 0, -1, r + s) for (r, _), s in zip(parts, shifts)])
            rows, counts = _unique_rows(recode[rows], np.ones(len(rows), np.int64))
            yield lang, words.dictionary.to_numpy(zero_copy_only=False), rows, counts

    for batch in batches:
        for lang, texts in batch.groupby("lang", sort=False)["text"]:
            for some in in_chunks(_cut_at_breaks(texts)):
                rows, distinct = _stretches(some)
                if len(rows):
                    waiting.setdefault(lang, []).append((rows, distinct))
                    size += len(rows)
                if size >= _PLACES_AT_ONCE:
                    yield from flush()
                    waiting, size = {}, 0
    yield from flush()


def _common_beginnings(texts: DataFrame, most: float) -> np.ndarray:
    """Hashes of the beginnings, of one word or more, that start more than about ``most`` phrases in all documents.

    There are at most ``MOST_WORDS`` times as many as groups of that size, so they fit in memory.
    """

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, words, rows, counts in _gathered(batches):
            for begun in list(_beginnings(rows, _word_hashes(words), lang))[:-1]:
                different, of = np.unique(begun, return_inverse=True)
                yield pd.DataFrame({"begun": different.view(np.int64), "f": np.bincount(of, counts).astype(np.int64)})

    found = texts.sample(SAMPLED, seed=1).mapInPandas(count, "begun long, f long").groupBy("begun").agg(F.sum("f").alias("f"))
    common = found.where(F.col("f") > most * SAMPLED).select("begun").toPandas()["begun"]
    return np.sort(common.to_numpy(np.int64).view(np.uint64))


def _deal(texts: DataFrame, groups: int, common: np.ndarray) -> DataFrame:
    """The places at which phrases begin, packed into a row for each group and stretch of the input."""
    shared = texts.sparkSession.sparkContext.broadcast(common)

    def deal(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, words, rows, counts in _gathered(batches):
            beginning = extend = None
            for begun in _beginnings(rows, _word_hashes(words), lang):
                beginning = begun if extend is None else np.where(extend, begun, beginning)
                known = np.isin(begun, shared.value)
                extend = known if extend is None else extend & known
            part = (beginning % np.uint64(groups)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            cuts = np.flatnonzero(np.diff(part[order])) + 1
            for some in np.split(order, cuts):
                used, codes = np.unique(np.append(rows[some].ravel(), -1), return_inverse=True)
                kind = np.uint16 if len(used) < 1 << 16 else np.uint32
                yield pd.DataFrame({
                    "part": [part[some[0]]],
                    "lang": [lang],
                    "words": [b"\n".join(words[used[1:]])],
                    # By column, so that equal codes lie side by side and compress well. Code 0 is no word.
                    "codes": [codes[:-1].reshape(-1, MOST_WORDS).T.astype(kind).tobytes()],
                    "counts": [counts[some].astype(np.uint32).tobytes()],
                })

    return texts.mapInPandas(deal, _BLOCKS)


def _subtree(blocks: pd.DataFrame, common: np.ndarray, least: int) -> Iterator[pd.DataFrame]:
    """The phrases of one group and language with their counts, and those of the phrases that they begin with.

    A beginning that was dealt to several groups has only part of its count here, so it is returned whatever it is.
    """
    dictionaries = [pa.array(words.split(b"\n"), pa.large_binary()) for words in blocks["words"]]
    words = pa.chunked_array(dictionaries).combine_chunks().dictionary_encode()
    recode, shift, rows = words.indices.to_numpy(), 0, []
    counts = np.concatenate([np.frombuffer(c, np.uint32) for c in blocks["counts"]]).astype(np.int64)
    for distinct, codes, count in zip(dictionaries, blocks["codes"], blocks["counts"]):
        kind = np.uint16 if len(distinct) + 1 < 1 << 16 else np.uint32
        block = np.frombuffer(codes, kind).reshape(MOST_WORDS, -1)
        rows.append(np.concatenate(([-1], recode[shift : shift + len(distinct)]))[block].T.astype(np.int32))
        shift += len(distinct)
    rows = np.concatenate(rows)
    lang = blocks["lang"].iloc[0]
    names = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = _word_hashes(names)
    begun = np.full(len(rows), pd.util.hash_array(np.array([lang], object))[0])
    # Of each leaf: the node it lies below, and of each node its text and the counts above it.
    node = np.zeros(len(rows), np.int64)
    texts, above = np.array([b""], object), np.zeros((1, 0), np.int64)
    for depth in range(1, MOST_WORDS + 1):
        long_enough = rows[:, depth - 1] >= 0
        rows, counts, node, begun = rows[long_enough], counts[long_enough], node[long_enough], begun[long_enough]
        if not len(rows):
            return
        word = rows[:, depth - 1]
        begun = mix(begun * _STEP + hashes[word])
        different, first, of = np.unique(node * len(names) + word, return_index=True, return_inverse=True)
        f = np.zeros(len(different), np.int64)
        np.add.at(f, of, counts)
        partial = np.isin(begun[first], common) if depth < MOST_WORDS else np.zeros(len(different), bool)
        stays = partial | (f >= least)
        parents = node[first][stays]
        texts = texts[parents] + (b" " if depth > 1 else b"") + names[word[first][stays]]
        above = above[parents]
        yield pd.DataFrame({
            "lang": lang,
            "phrase": [t.decode("utf-8", "surrogatepass") for t in texts],
            "n_words": depth,
            "f": f[stays],
            "before": list(above),
        })
        above = np.column_stack((above, np.where(partial[stays], 0, f[stays])))
        renumbered = np.cumsum(stays) - 1
        below = stays[of]
        rows, counts, node, begun = rows[below], counts[below], renumbered[of[below]], begun[below]


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT, group_places: int = GROUP_PLACES) -> tuple[DataFrame, DataFrame]:
    """Two tables: ``lang``, ``phrase``, ``n_words``, ``f`` and ``before`` of every phrase of at most four words with
    ``least`` occurrences; and ``lang`` and ``n``, the number of words of each language.

    ``before`` holds the counts of the phrase's first word, first two words and so on; 0 stands for a beginning that
    was too common for one group, whose count is in its own row.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang")
    texts = docs.select(lang, F.col("text").cast("string").alias("text")).where("text is not null")
    # A word takes at least two characters with the space after it, and about six in prose.
    characters = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    groups = characters // (6 * group_places) + 1
    common = _common_beginnings(texts, group_places / 4) if groups > 1 else np.zeros(0, np.uint64)
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def build(blocks: pd.DataFrame) -> pd.DataFrame:
        total = sum(int(np.frombuffer(c, np.uint32).sum(dtype=np.int64)) for c in blocks["counts"])
        root = pd.DataFrame({"lang": blocks["lang"].iloc[:1], "phrase": "", "n_words": 0, "f": total, "before": [[]]})
        return pd.concat([root, *_subtree(blocks, shared.value, least)], ignore_index=True)

    nodes = written(_deal(texts, groups, common).groupBy("part", "lang").applyInPandas(build, _NODES))
    whole = nodes.where("n_words > 0").groupBy("lang", "phrase").agg(
        F.first("n_words").alias("n_words"), F.sum("f").alias("f"), F.first("before").alias("before")
    )
    return whole.where(F.col("f") >= least), nodes.where("n_words = 0").groupBy("lang").agg(F.sum("f").alias("n"))


def collocations(docs: DataFrame, best: int = BEST, group_places: int = GROUP_PLACES) -> DataFrame:
    """The ``best`` phrases of two to four words of each language, by how much more often their words occur together
    than the two parts of the phrase do at its weakest cut.

    Columns: lang, rank, phrase, a (occurrences), l and r (those of the parts), n (words of the language), score. A
    phrase is left out if most of its occurrences lie in one longer phrase. Missing and empty texts have no words;
    documents without a language form one of their own; repeated rows count each time.
    """
    found, sizes = phrase_counts(docs, group_places=group_places)
    found = written(found)
    phrases = found.where("n_words > 1")
    counts = found.select("lang", F.col("phrase").alias("part"), F.col("f").alias("part_f"))

    cut = F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("k")
    cuts = phrases.select("lang", "phrase", F.col("f").alias("a"), "before", cut)
    cuts = cuts.withColumn("head", F.expr("substring_index(phrase, ' ', k)"))
    cuts = cuts.withColumn("part", F.expr("substring(phrase, length(head) + 2)"))
    cuts = cuts.join(counts, ["lang", "part"]).withColumnRenamed("part_f", "r").drop("part")
    # Most beginnings were counted in the phrase's own part of the tree; only the most common ones are looked up.
    inner = cuts.withColumn("l", F.expr("before[k - 1]"))
    looked_up = inner.where("l = 0").drop("l").withColumnRenamed("head", "part").join(counts, ["lang", "part"])
    names = ["lang", "phrase", "a", "k", "r"]
    cuts = inner.where("l > 0").select(*names, "l").unionByName(looked_up.select(*names, F.col("part_f").alias("l")))
    # A decimal, because the product can pass 64 bits.
    score = F.expr("(cast(a as decimal(20, 0)) * 2000000) div (l + r)")
    weakest = cuts.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "k", "l", "r", "a")).alias("cut"))

    longer = phrases.where("n_words > 2").select("f", "lang", F.split("phrase", " ").alias("words"), "n_words")
    inside = F.expr(
        "flatten(transform(sequence(2, n_words - 1), size -> transform(sequence(1, n_words - size + 1), "
        "first -> array_join(slice(words, first, size), ' '))))"
    )
    inside = longer.select("lang", "f", F.explode(F.array_distinct(inside)).alias("phrase"))
    inside = inside.groupBy("lang", "phrase").agg(F.max("f").alias("longer_f"))
    kept = weakest.join(inside, ["lang", "phrase"], "left").where(
        f"longer_f is null or 100 * longer_f < {COVERED} * cut.a"
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.select("lang", "phrase", "cut.*").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
