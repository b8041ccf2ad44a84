"""Mix sources to target weights by weighted fair queueing.

The documents of each source are shuffled and queue up; a document's virtual finish time is the number of tokens
its source has sent with it, divided by the source's weight. Taking documents in the order of that time, until
the total budget is spent, gives each source its share. A source that runs out starts again, up to a limit.

The finish time at which the budget is spent follows from the sizes of the sources alone. Cutting the sorted queue
there is therefore a comparison with each document's own finish time, and no running total over all documents is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.storage import written

#: Weights of the sources in the order of their names, repeated as often as needed.
WEIGHTS = (1, 2, 3)
#: How often a document may be taken.
MOST_PASSES = 3
#: Documents, on average, in a piece of a queue if one source held them all. Sources are cut into pieces, so that no
#: task holds a whole one.
PIECE_DOCUMENTS = 2_000


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for a missing text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source_size``, ``target`` and ``level`` of each source, from rows of ``source`` and ``size``.

    The targets share the total size by weight. None exceeds :data:`MOST_PASSES` times its source: all others
    share what such a source can't fill. That is one water level, at which each source gets its weight times
    the level or, if less, all that it may give. The level is the virtual finish time at which the budget ends.
    """
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*map(F.lit, WEIGHTS))
    by_limit = Window.orderBy("limit", F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    most = F.col("source_size") * MOST_PASSES
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(weights, (F.row_number().over(by_name) - 1) % len(WEIGHTS) + 1))
        .withColumn("limit", most / F.col("weight"))
        .withColumn("spent", F.coalesce(F.sum(most).over(before), F.lit(0)))
        .withColumn("level", (F.sum("source_size").over(everything) - F.col("spent")) / F.sum("weight").over(onward))
        .withColumn("within", F.when(F.col("level") <= F.col("limit"), F.col("limit")))
        .withColumn("level", F.min_by("level", "within").over(everything))
        .withColumn("target", F.least(most, F.col("weight") * F.col("level")).cast("double"))
        .select("source", "source_size", "weight", "target", "level")
    )


def queue_documents(rows: DataFrame, seed: int = 0) -> DataFrame:
    """``rows`` (with ``doc_id``, ``source`` and ``size``) and a column ``queued`` of their place in the mix: a
    struct of ``source_size``, ``target`` (both of the source) and ``passes``, for each time the document is
    taken its virtual ``finish`` time and the tokens ``taken``.

    The document at which the budget ends is taken in part, so the tokens taken from each source equal its
    target to one token. A missing source is a source of its own, and repeated rows queue up as often as they
    occur. The order depends on ``seed``, ``doc_id``, ``size`` and the number of rows alone, so reruns agree.
    """
    queue_pieces = rows.count() // PIECE_DOCUMENTS + 1
    keyed = rows.select(
        F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("row"),
        "source",
        "size",
        F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("size")).alias("place"),
    ).withColumns({
        "piece": F.pmod(F.shiftright("place", 40), F.lit(queue_pieces)),
        "name": F.coalesce("source", F.lit("")),
        "unnamed": F.col("source").isNull(),
    })
    keys = ["name", "unnamed", "piece"]
    sizes = keyed.groupBy("source", *keys).agg(F.sum("size").alias("size"))
    earlier = Window.partitionBy("source").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (
        sizes.withColumn("ahead", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
        .join(source_targets(sizes).withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .select(*keys, "ahead", "source_size", "weight", "target", "level")
    )
    within = Window.partitionBy(*keys).orderBy("place", "row.doc_id", "size")
    start = F.col("ahead") + F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    # The source has sent this much before the document when it comes to it in its pass number n.
    sent = lambda n: F.col("start") + n * F.col("source_size")
    passes = F.transform(
        F.sequence(F.lit(0), F.lit(MOST_PASSES - 1)),
        lambda n: F.struct(
            ((sent(n) + F.col("size")) / F.col("weight")).alias("finish"),
            # All of a document that finishes before the budget ends, and of the next one what is still sent by then.
            F.least("size", F.round((F.col("level") - sent(n) / F.col("weight")) * F.col("weight")).cast("long")).alias("taken"),
        ),
    )
    return (
        keyed.join(pieces, keys)
        .withColumn("start", start)
        .withColumn("passes", F.filter(passes, lambda p: p["taken"] > 0))
        .select("row.*", F.struct("source_size", "target", "passes").alias("queued"))
    )


def mix_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, sorted by virtual finish time over the whole table.

    A document appears once for each pass that takes it; where a pass takes only part of it, ``text`` holds
    that many of its first words. Documents without words aren't taken. ``n_chars`` is adjusted where present.
    """
    doc = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    sized = docs.select(doc.alias("doc"), "doc_id", "source", word_count(F.col("text")).alias("size"))
    # Cut after each word, so that the parts put together are the text again.
    parts = F.split("doc.text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    first_words = F.array_join(F.slice(parts, 1, F.col("taken").cast("int")), "")
    text = F.when(F.col("taken") < F.col("size"), first_words).otherwise(F.col("doc.text"))
    columns = {c: F.col(f"doc.`{c}`") for c in docs.columns} | {"text": F.col("mixed")}
    if "n_chars" in columns:
        columns["n_chars"] = F.length("mixed").cast(docs.schema["n_chars"].dataType)
    return (
        queue_documents(sized, seed)
        .select("doc", "size", "doc_id", F.explode("queued.passes").alias("pass"))
        .select("doc", "doc_id", "size", "pass.finish", "pass.taken")
        .withColumn("mixed", text)
        .orderBy("finish", "doc_id")
        .select(*(value.alias(c) for c, value in columns.items()))
    )


def mixed_word_counts(docs: DataFrame) -> DataFrame:
    """How many words the mix takes of each document, with the size and the target of its source."""
    sizes = written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    taken = F.aggregate("queued.passes", F.lit(0).cast("long"), lambda total, p: total + p["taken"])
    return queue_documents(sizes).select("doc_id", "size", "queued.source_size", "queued.target", taken.alias("taken"))
