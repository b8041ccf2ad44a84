"""The operators applied to a folder of tables, each with its production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.llm import (
    edit_fingerprints,
    licences,
    mixing,
    near_copies,
    packing,
    personal_data,
    phrases,
    quality_rules,
    secrets,
    token_counts,
    toxicity,
    weak_labels,
)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document is or names."""
    return licences.find_licences(documents(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of the sources by weight takes of each document."""
    return mixing.mixed_word_counts(documents(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of a document lies in the packed training sequences."""
    return packing.packed_piece_digests(documents(spark, folder))


def labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in each document."""
    return secrets.secret_digests(documents(spark, folder))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents the quality rules and the n-gram model keep."""
    docs = documents(spark, folder)
    return quality_rules.apply_quality_rules(docs, quality_rules.train_quality_model(docs, labels(spark, folder)))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, with a quarter of them held out of training."""
    return toxicity.held_out_scores(documents(spark, folder), labels(spark, folder))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents the classifier trained on heuristics keeps."""
    return weak_labels.classify_quality(documents(spark, folder))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint, how alike it is to an edited text's and to the next document's, and the class
    of near copies that it belongs to."""
    return edit_fingerprints.near_copy_classes(edit_fingerprints.fingerprint_with_successor(documents(spark, folder)))


def near_copy_links(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that each document belongs to, and how many others it is linked to."""
    return near_copies.link_near_copies(documents(spark, folder)).select("doc_id", "class_id", "n_links")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in each document."""
    return personal_data.personal_data_digests(documents(spark, folder))


def document_token_counts(spark: SparkSession, folder: str, cache: str | None = None) -> DataFrame:
    """The number of tokens of each document. ``cache`` is a folder that keeps counts for later runs."""
    return token_counts.count_tokens(documents(spark, folder), cache)


def language_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(documents(spark, folder))
