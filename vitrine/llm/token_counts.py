"""Count tokens with a lasting cache, so that a text is encoded once for each version of a tokenizer.

Texts are known by a digest of their normalised content: runs of ASCII white space become one space, which no
tokenizer of this kind sees. Each version of a tokenizer has its own folder in the cache, named by the digest of its
file. A run looks its digests up there, encodes one text for each digest that is missing, and appends the counts.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.storage import exists, new_folder, written
from vitrine.llm.words import in_chunks

#: The tokenizer in the folder that ``TOKENIZER_DIR`` names.
TOKENIZER_FILE = "word_bpe_49k.json"
#: Documents with more tokens than this are over the limit.
MOST_TOKENS = 2048

CACHE = "content binary, n_tokens long"

# Words whose counts a worker remembers at most; beyond it the memory starts anew. It bounds memory, not the result.
_REMEMBERED = 500_000


class TokenCounter:
    """Counts the tokens of normalised texts. No token of the tokenizer spans white space, so each distinct word is
    encoded once and its count looked up afterwards."""

    def __init__(self, tokenizer: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer.decode())
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, int] = {}

    def count(self, texts: list[str]) -> np.ndarray:
        if len(self.known) > _REMEMBERED:
            self.known = {}
        parts = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        words = parts.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        if new := [w for w in distinct if w not in self.known]:
            found = self.tokenizer.encode_batch(new, add_special_tokens=False)
            self.known.update(zip(new, map(len, found)))
        lengths = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        total = np.concatenate(([0], np.cumsum(lengths[words.indices.to_numpy()])))
        return np.diff(total[parts.offsets.to_numpy()])


@lru_cache(maxsize=1)
def _counter(tokenizer: bytes) -> TokenCounter:
    """A worker process serves many tasks, and keeps its words between them."""
    return TokenCounter(tokenizer)


def normalised(text: str) -> Column:
    """The column ``text`` with single spaces for white space and none at its ends; a missing text is empty."""
    return F.trim(F.regexp_replace(F.coalesce(F.col(text).cast("string"), F.lit("")), r"[ \t-\r]+", " "))


def _digest(content: Column) -> Column:
    return F.unhex(F.sha2(content, 256))


def _encode(texts: DataFrame, tokenizer: bytes) -> DataFrame:
    """``content`` and ``n_tokens`` of rows with ``content`` and ``text``."""
    shared = texts.sparkSession.sparkContext.broadcast(tokenizer)

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = _counter(shared.value)
        for batch in batches:
            batch = batch.drop_duplicates("content")
            found = [counter.count(some) for some in in_chunks(batch["text"])]
            yield pd.DataFrame({"content": batch["content"], "n_tokens": np.concatenate([np.zeros(0, int), *found])})

    return texts.select("content", "text").mapInPandas(count, CACHE)


def count_tokens(docs: DataFrame, cache: str | None = None, tokenizer_file: str | None = None) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of each document.

    ``cache`` is the folder that keeps counts between runs; by default the run starts a new one. Missing and empty
    texts have no tokens. Repeated rows, and rows without ``doc_id``, are counted like all others. Where a text holds
    a special token of the tokenizer literally, it counts as that token.

    Only digests are compared with the cache. Texts are shuffled once, by digest and id, to pick those to encode, or
    not at all if the list of missing digests is small enough for Spark to broadcast. Two runs that append the same
    digest at once do no harm.
    """
    spark = docs.sparkSession
    tokenizer = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)).read_bytes()
    folder = f"{cache or new_folder(spark)}/{hashlib.sha256(tokenizer).hexdigest()}"
    doc_id, text = F.col("doc_id").cast("long").alias("doc_id"), normalised("text")
    size = F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)).cast("long").alias("n_bytes")
    digests = written(docs.select(doc_id, size, _digest(text).alias("content")))

    missing = digests.groupBy("content").agg(F.min("doc_id").alias("doc_id"))
    if exists(spark, folder):
        missing = missing.join(spark.read.schema(CACHE).parquet(folder), "content", "left_anti")
    missing = written(missing).alias("missing")
    texts = docs.select(doc_id, text.alias("text")).withColumn("content", _digest(F.col("text"))).alias("texts")
    same = (F.col("texts.content") == F.col("missing.content")) & F.col("texts.doc_id").eqNullSafe(F.col("missing.doc_id"))
    _encode(texts.join(missing, same, "left_semi"), tokenizer).write.mode("append").parquet(folder)

    counts = spark.read.schema(CACHE).parquet(folder).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))
    return digests.join(counts, "content").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > MOST_TOKENS).alias("over_limit")
    )
