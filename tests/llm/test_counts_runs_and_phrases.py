"""Token counts, periodic runs and phrases, each against a plain computation."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from conftest_llm import prose, table
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vitrine.llm import periodic_runs, phrases, token_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """All (start, length, period), found by comparing the text with itself at each distance."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def repeating(seed: int) -> str:
    """A made-up text of few different words, whose end often repeats."""
    rng = random.Random(seed)
    words = rng.choices("abcé"[: rng.randint(1, 4)], k=rng.randint(1, 60))
    first, times = rng.randrange(len(words)), rng.randint(1, 9)
    period = 1 + (len(words) - first) // times
    return rng.choice([" ", "\n\t"]).join(w if i < first else words[first + (i - first) % period] for i, w in enumerate(words))


def test_runs_match_a_plain_search(spark, docs, nothing):
    some = docs.where("text is null or length(text) < 9000").select("doc_id", "text")
    some = some.unionByName(spark.createDataFrame([(1000 + i, repeating(i)) for i in range(500)], "doc_id long, text string"))
    expected = Counter()
    for row in some.collect():
        words = WORD.findall(row.text or "")
        runs = plain_runs(words)
        again = {i for start, length, period in runs for i in range(start + period, start + length)}
        longest = min(((-length, start, period) for start, length, period in runs), default=None)
        best = (longest[1], -longest[0], longest[2], -longest[0] * 1000 // longest[2]) if longest else (None,) * 4
        lines = "".join(f"{a},{b},{c}\n" for a, b, c in sorted(runs, key=lambda r: (r[0], r[2])))
        left = " ".join(w for i, w in enumerate(words) if i not in again)
        digests = (hashlib.sha256(t.encode()).hexdigest() for t in (lines, left))
        expected[(row.doc_id, len(runs), *best, *digests)] += 1
    assert Counter(tuple(r) for r in periodic_runs.run_digests(some).collect()) == expected
    assert periodic_runs.find_runs(nothing).count() == 0


def test_a_long_text_that_repeats_is_one_run(spark):
    texts = ["again " * 100_000, " ".join(str(i % 3000) for i in range(60_000))]
    found = periodic_runs.find_runs(table(spark, texts)).orderBy("doc_id").collect()
    assert [[tuple(run) for run in r.runs] for r in found] == [[(0, 100_000, 1)], [(0, 60_000, 3000)]]
    assert found[0].collapsed == "again"


def test_tokens_are_those_of_the_library(spark, docs, nothing, tmp_path):
    file = Path(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(str(file))
    odd = ["It's  1234 á ́b", "<|endoftext|> A<|ENDOFTEXT|>b <|startoftext|>", "\x1cfile\x85  x", "ΑΣ Σ", "don't\n\nSTOP" * 50]
    every = docs.select("doc_id", "text").unionByName(spark.createDataFrame(list(enumerate(odd, 500)), "doc_id long, text string"))
    expected = Counter()
    for row in every.collect():
        count = len(tokenizer.encode(row.text or "", add_special_tokens=False).ids)
        expected[(row.doc_id, len((row.text or "").encode()), count, count > 2048)] += 1
    cache = str(tmp_path / "cache")
    for _ in range(2):
        assert Counter(tuple(r) for r in token_counts.count_tokens(every, cache).collect()) == expected
    assert token_counts.count_tokens(nothing).count() == 0


def test_only_new_texts_are_encoded(spark, tmp_path):
    cache = tmp_path / "cache"
    stored = lambda: spark.read.parquet(*map(str, cache.iterdir())).count()
    token_counts.count_tokens(table(spark, ["one two", "one \n two ", "three"]), str(cache)).collect()
    assert stored() == 2
    token_counts.count_tokens(table(spark, ["three", "four", "one two"]), str(cache)).collect()
    assert stored() == 3
    # Another version of the tokenizer has counts of its own.
    file = Path(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE)
    other = tmp_path / "other.json"
    other.write_bytes(file.read_bytes() + b"\n")
    token_counts.count_tokens(table(spark, ["three"]), str(cache), str(other)).collect()
    assert stored() == 4 and len(list(cache.iterdir())) == 2


def plain_phrases(rows, best: int) -> set[tuple]:
    lower = {c: c + 32 for c in range(65, 91)}
    f, n, longer, found = Counter(), Counter(), Counter(), defaultdict(list)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    candidates = {p: a for p, a in f.items() if len(p) > 2 and a >= 30}
    for (lang, *words), a in candidates.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                longer[(lang, *words[i : i + k])] = max(longer[(lang, *words[i : i + k])], a)
    for (lang, *words), a in candidates.items():
        if 100 * longer[(lang, *words)] < 80 * a:
            cuts = [(k, f[(lang, *words[:k])], f[(lang, *words[k:])]) for k in range(1, len(words))]
            score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, x, y in cuts)
            found[lang].append((-score, -a, " ".join(words).encode(), left, right))
    return {
        (lang, i, phrase.decode(), -a, left, right, n[lang], -score)
        for lang, ranked in found.items()
        for i, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:best], 1)
    }


@pytest.mark.parametrize("group_places", [1_000_000, 500])
def test_phrases_match_plain_counting(spark, nothing, group_places):
    # Few different words, so that phrases repeat, and one word so common that its phrases need several groups.
    rng = random.Random(4)
    vocabulary = ["The", "the", "the", "of", "ÜBER", "漢字", "x#1", *prose(1, 12).split(" ")]
    line = lambda: "".join(w + rng.choice([" "] * 9 + ["\t", ", ", "\n"]) for w in rng.choices(vocabulary, k=40))
    rows = [(rng.choice(["en", "de", None]), line()) for _ in range(700)]
    rows += [("en", "New York City hall " * 40), ("en", None), ("en", ""), ("fr", "seul"), ("en", " \n.,")]
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("phrase", F.lit("a clashing name"))
    expected = plain_phrases([(lang or "und", text) for lang, text in rows], 200)
    found = phrases.collocations(docs, best=200, group_places=group_places)
    assert {tuple(r) for r in found.collect()} == expected and len(expected) > 100
    assert phrases.collocations(nothing).count() == 0
