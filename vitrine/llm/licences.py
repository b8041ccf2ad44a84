"""Recognise licences by the digest of their canonical text.

Two texts of one licence differ in case, punctuation, line breaks, copyright lines and a few spellings. With
these made alike, equal licences have equal digests, and recognising them is one hash join with the known ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.licence_texts import EQUIVALENT_SPELLINGS, known_texts

# A line that only says who holds the copyright.
_COPYRIGHT_LINE = r"(?mi)^[ \t/*#;-]*+(?:copyright\b|\(c\)|©)(?=.*(?:\(c\)|©|\d{4})).*$"


def canonical(text: Column) -> Column:
    """``text`` in lower case, without copyright lines and punctuation, in one spelling. Line feeds stay."""
    signed = text.contains("©") | F.lower(text).contains("copyright") | F.lower(text).contains("(c)")
    plain = F.when(signed, F.regexp_replace(text, _COPYRIGHT_LINE, "")).otherwise(text)
    plain = F.regexp_replace(F.lower(plain), r"[^\p{L}\p{N}\n]+", " ")

    def respelled(words: Column) -> Column:
        for spelling, kept in EQUIVALENT_SPELLINGS.items():
            words = F.regexp_replace(words, rf"\b{spelling}\b", kept)
        return words

    # The one-element array names the plain text, so that testing and replacing don't compute it twice.
    to_respell = rf"\b(?:{'|'.join(EQUIVALENT_SPELLINGS)})\b"
    return F.transform(F.array(plain), lambda t: F.when(t.rlike(to_respell), respelled(t)).otherwise(t))[0]


def canonical_digest(canonical_text: Column) -> Column:
    """Digest of the words, whatever white space is between them."""
    return F.sha2(F.trim(F.regexp_replace(canonical_text, r"\s{2,}|\n", " ")), 256)


def known_digests(licences: DataFrame) -> DataFrame:
    """``digest`` and ``licence`` of rows with ``licence`` and ``text``; the first name wins where two are equal."""
    found = licences.select(canonical_digest(canonical(F.col("text"))).alias("digest"), "licence")
    return found.where(F.col("digest") != F.sha2(F.lit(""), 256)).groupBy("digest").agg(F.min("licence").alias("licence"))


def builtin_licences(docs: DataFrame) -> DataFrame:
    """The licences that the library knows, as rows of ``licence`` and ``text``."""
    return docs.sparkSession.createDataFrame(known_texts(), "licence string, text string")


def find_licences(docs: DataFrame, licences: DataFrame | None = None) -> DataFrame:
    """For each document the ``digest`` of its canonical text, the ``licence`` whose text it is as a whole, and
    ``notices``, the sorted licences that a single line of it names with a known notice.

    ``licences`` (``licence``, ``text``) replaces the built-in ones. It must fit in memory: its digests go to
    each executor, for the notices as one map. A missing text has no digest, and neither it nor an empty one has a licence;
    repeated rows and rows without ``doc_id`` are kept.
    """
    known = known_digests(licences if licences is not None else builtin_licences(docs))
    lookup = known.agg(F.map_from_entries(F.collect_list(F.struct("digest", "licence"))).alias("known"))
    plain = docs.select("doc_id", canonical(F.col("text")).alias("plain"))
    digests = plain.select(
        "doc_id",
        canonical_digest(F.col("plain")).alias("digest"),
        F.transform(F.split("plain", "\n"), lambda line: F.sha2(F.trim(line), 256)).alias("lines"),
    )
    notices = F.transform("lines", lambda line: F.col("known")[line])
    return digests.join(F.broadcast(known), "digest", "left").crossJoin(F.broadcast(lookup)).select(
        "doc_id",
        "digest",
        "licence",
        F.coalesce(F.array_sort(F.array_distinct(F.array_compact(notices))), F.array()).alias("notices"),
    )
