"""The whole pipeline on made-up documents with junk, near copies and mail addresses."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
from conftest_llm import edited, prose, table
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from vitrine.llm.tokens import TOKENIZER_FILE


def test_pipeline_keeps_one_clean_copy_without_personal_data(spark, tmp_path):
    mail = "Write to sam.smith@example.org today."
    clean = [f"{prose(i, 150)} {mail} {prose(i + 500, 20)}" for i in range(300)]
    copies = [edited(clean[0], seed, 2) for seed in range(20)]
    junk = [" ".join(w + "###" for w in prose(i, 90).split(" ")) for i in range(700, 780)]
    # With a single source, the mix takes each document once.
    docs = table(spark, [*clean, *copies, *junk]).withColumn("source", F.lit("web"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)))
    texts = [tokenizer.decode(np.frombuffer(ids, "<u4").tolist()) for ids in packed.ids]
    assert not any("sam.smith" in t for t in texts) and sum("[EMAIL]" in t for t in texts) > 200
    kept = set(packed.doc_id)
    assert len(kept & {0, *range(300, 320)}) == 1
    assert len(kept & set(range(1, 300))) >= 290 and len(kept & set(range(320, 400))) <= 4
