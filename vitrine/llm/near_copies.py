"""Find all pairs of texts whose five-word shingles have a Jaccard similarity of 0.8 or more.

1. Equal texts are one node, however many copies there are.
2. Each node gets a MinHash signature, dealt over the trees of an LSH forest. Nodes that share a prefix in some
   tree are candidates. Prefixes are shortened until a pair at the threshold meets in some tree with the target
   recall.
3. Within a shared prefix, nodes are gathered around leaders, whose signatures tell which nodes could be similar.
   This takes time in proportion to the nodes, not to their pairs. The groups of all trees are joined.
4. Within a group, the shingles themselves decide. Large groups are compared block by block, spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.components import connected
from vitrine.llm.storage import free_name, written
from vitrine.llm.words import Words, in_chunks, mix, split_words, windows

#: Words of a shingle, and the similarity from which on two texts are linked.
SHINGLE_WORDS, THRESHOLD = 5, 0.8
#: Trees of the forest, their depth at first, and the share of pairs at the threshold that must meet in one.
TREES, DEPTH, RECALL = 16, 12, 0.99

# Estimated similarity to a leader from which on a node may be similar to one of the leader's nodes, and below
# which it leads nodes itself. If two nodes are THRESHOLD alike, and one is like its leader, then by the triangle
# inequality the other is at least 0.8 + 0.75 - 1 = 0.55 like that leader; the rest allows for the estimate's error.
JOINS_FROM, LEADS_BELOW = 0.4, 0.75
# The same between the leaders of two nodes that are THRESHOLD alike: 0.8 + 2 * 0.75 - 2 = 0.3, less the error.
LEADERS_JOIN_FROM = 0.15

# Nodes of one shared prefix that a task gathers at first, and nodes of a block whose pairs are compared.
PREFIX_PIECE, BLOCK = 20_000, 1000
# Rows that a task hands on at once.
BATCH_ROWS = 5000


def prefix_length(threshold: float = THRESHOLD, trees: int = TREES, recall: float = RECALL) -> int:
    """The longest prefix at which two texts at the threshold share one in some tree with the chance ``recall``."""
    depth = DEPTH
    while depth > 1 and 1 - (1 - threshold**depth) ** trees < recall:
        depth -= 1
    return depth


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each shingle and its text, in the order of the texts. A text of fewer words is one shingle."""
    hashes, first = windows(words, SHINGLE_WORDS)
    texts = words.text_of_words()[first]
    short = np.flatnonzero(words.counts < SHINGLE_WORDS)
    whole = np.zeros(len(short), np.uint64)
    for i in range(SHINGLE_WORDS - 1):
        has = words.counts[short] > i
        whole[has] = mix(whole[has] + words.hashes[words.first[short[has]] + i])
    texts = np.concatenate((texts, short))
    order = np.argsort(texts, kind="stable")
    return np.concatenate((hashes, whole))[order], texts[order]


def _signatures(docs: DataFrame, depth: int) -> DataFrame:
    """``node``, ``doc_id``, ``signature`` (a byte of each hash) and ``prefixes`` (one of each tree)."""
    random = np.random.RandomState(11)
    times, flips = (random.randint(0, 1 << 32, TREES * depth, np.uint64).astype(np.uint32) for _ in range(2))
    times |= np.uint32(1)

    def sign(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = 0
            for texts in in_chunks(batch["text"]):
                found, of = shingles(split_words(texts))
                starts = np.searchsorted(of, np.arange(len(texts)))
                short = (found >> np.uint64(32)).astype(np.uint32)
                least = np.stack([np.minimum.reduceat((short ^ f) * t, starts) for t, f in zip(times, flips)], 1)
                prefixes = np.tile(np.arange(TREES, dtype=np.uint64), (len(texts), 1))
                for level in range(depth):
                    prefixes = mix(prefixes * np.uint64(31) + least[:, level::depth])
                yield pd.DataFrame({
                    "node": batch["node"].iloc[done : done + len(texts)].array,
                    "doc_id": batch["doc_id"].iloc[done : done + len(texts)].astype("Int64").array,
                    "signature": [row.tobytes() for row in (least >> np.uint32(13)).astype(np.uint8)],
                    "prefixes": list(prefixes.view(np.int64)),
                })
                done += len(texts)

    rows = docs.select(text_node().alias("node"), F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInPandas(sign, "node long, doc_id long, signature binary, prefixes array<long>")


def text_node() -> Column:
    """The number that stands for a text; a missing text counts as an empty one."""
    return F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit("")))


def in_groups(batches: Iterable[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The rows of each key, in one table each, from batches that are sorted by the keys."""
    kept: list[pd.DataFrame] = []
    last = None
    for batch in batches:
        values = batch[keys].to_numpy()
        cuts = np.flatnonzero((values[1:] != values[:-1]).any(1)) + 1 if len(batch) else []
        for a, b in zip([0, *cuts], [*cuts, len(batch)]):
            if b > a:
                if kept and tuple(values[a]) != last:
                    yield pd.concat(kept, ignore_index=True)
                    kept = []
                last = tuple(values[a])
                kept.append(batch.iloc[a:b])
    if kept:
        yield pd.concat(kept, ignore_index=True)


def in_batches(groups: Iterable[dict[str, np.ndarray]]) -> Iterator[pd.DataFrame]:
    """The columns of many small groups in few tables."""
    kept: list[dict[str, np.ndarray]] = []
    rows = 0
    for group in groups:
        kept.append(group)
        rows += len(group["node"])
        if rows >= BATCH_ROWS:
            yield pd.DataFrame({name: np.concatenate([g[name] for g in kept]) for name in group})
            kept, rows = [], 0
    if kept:
        yield pd.DataFrame({name: np.concatenate([g[name] for g in kept]) for name in kept[0]})


def gather_around_leaders(
    batches: Iterable[pd.DataFrame], joins_from: float, leads_below: float
) -> Iterator[dict[str, np.ndarray]]:
    """From rows sorted by ``prefix``, ``piece`` and ``node``: each node with the smallest node of its group, and
    with its signature if it leads others. Groups that share a node are one."""
    for group in in_groups(batches, ["prefix", "piece"]):
        marks = np.frombuffer(b"".join(group["signature"]), np.uint8).reshape(len(group), -1)
        first = np.arange(len(group))
        leads = np.zeros(len(group), bool)
        waiting = first
        while len(waiting):
            # The first node left leads; nodes much like it need no other leader, but may still be like others.
            leader = waiting[0]
            alike = (marks == marks[leader]).mean(1)
            joined = np.unique(first[alike >= joins_from])
            merged = np.arange(len(group))
            merged[joined] = joined[0]
            first = merged[first]
            leads[leader] = True
            waiting = waiting[(alike[waiting] < leads_below) & (waiting != leader)]
        nodes = group["node"].to_numpy()
        signatures = np.where(leads, group["signature"].to_numpy(object), None)
        yield {"node": nodes, "root": nodes[first], "prefix": group["prefix"].to_numpy(), "signature": signatures}


def dealt_leaders(leaders: DataFrame) -> DataFrame:
    """``leaders`` with the ``piece`` of their ``prefix`` in which a task compares them.

    No piece is much larger than PREFIX_PIECE. Where a prefix has more leaders, they are dealt into halves of pieces,
    and each half meets each other one, so that any two leaders are in a piece together.
    """
    count = F.col("count")
    halves = F.when(count > PREFIX_PIECE, F.ceil(2 * count / PREFIX_PIECE)).otherwise(2).cast("int")
    sizes = leaders.groupBy("prefix").count().select("prefix", halves.alias("halves"))
    # Two halves make one piece, so all leaders may be in the first.
    half = F.when(F.col("halves") > 2, F.pmod(F.xxhash64("node"), "halves")).otherwise(0).cast("int")
    others = F.when(F.col("halves") > 2, F.sequence(F.lit(0), F.col("halves") - 1)).otherwise(F.array(F.lit(1)))
    dealt = leaders.join(sizes, "prefix").withColumn("half", half)
    dealt = dealt.withColumn("other", F.explode(others)).where("other != half")
    piece = F.least("half", "other") * F.col("halves") + F.greatest("half", "other")
    return dealt.withColumn("piece", piece).select("prefix", "piece", "node", "signature")


def grouped_by_prefix(nodes: DataFrame, joins_from: float, leads_below: float, leaders_join_from: float) -> DataFrame:
    """``node`` and ``root`` (its group) of all nodes that may be similar to another, from rows of ``node``,
    ``signature`` and ``prefixes``. Two nodes are compared if they share a prefix.

    Where a prefix is gathered in several pieces, leaders of different pieces join from ``leaders_join_from`` on."""
    placed = nodes.select("node", F.explode("prefixes").alias("prefix"))
    shared = placed.groupBy("prefix").count().where("count > 1")
    pieces = F.ceil(F.col("count") / PREFIX_PIECE)
    rows = (
        placed.join(shared, "prefix")
        .join(nodes.select("node", "signature"), "node")
        .withColumn("piece", F.pmod(F.hash("node"), pieces).cast("int"))
        .withColumn("pieces", pieces)
    )
    schema = "node long, root long, prefix long, signature binary"

    def gather(found: DataFrame, joins_from: float) -> DataFrame:
        sorted_rows = found.repartition("prefix", "piece").sortWithinPartitions("prefix", "piece", "node")

        def around_leaders(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            return in_batches(gather_around_leaders(batches, joins_from, leads_below))

        return sorted_rows.select("prefix", "piece", "node", "signature").mapInPandas(around_leaders, schema)

    first = written(gather(rows, joins_from))
    # Where a prefix was gathered in pieces, their leaders are gathered once more, across the pieces.
    split = shared.where(F.col("count") > PREFIX_PIECE).select("prefix")
    leaders = dealt_leaders(first.where("signature is not null").join(split, "prefix"))
    return connected(first.select("node", "root").unionByName(gather(leaders, leaders_join_from).select("node", "root")))


def compare_block(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From rows sorted by ``root``, ``one`` and ``other``, each group two blocks of texts (or one with itself):
    each node's links across the blocks, in documents, and the smallest node that links lead to."""
    for group in in_groups(batches, ["root", "one", "other"]):
        group = group.drop_duplicates("node", ignore_index=True)
        sizes, keys, owners = [], [], []
        done = 0
        for texts in in_chunks(group["text"]):
            found, of = shingles(split_words(texts))
            order = np.lexsort((found, of))
            found, of = found[order], of[order]
            new = np.concatenate(([True], (found[1:] != found[:-1]) | (of[1:] != of[:-1])))
            keys.append(found[new])
            owners.append(of[new] + done)
            sizes.append(np.bincount(of[new], minlength=len(texts)))
            done += len(texts)
        size, key, owner = np.concatenate(sizes), np.concatenate(keys), np.concatenate(owners)
        _, column, times = np.unique(key, return_inverse=True, return_counts=True)
        shared = times[column] > 1
        _, column = np.unique(column[shared], return_inverse=True)
        owner = owner[shared]
        common = np.zeros((len(group), len(group)), np.float32)
        order = np.argsort(column, kind="stable")
        column, owner = column[order], owner[order]
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
            a, b = np.searchsorted(column, (start, start + 4096))
            has = np.zeros((len(group), 4096), np.float32)
            has[owner[a:b], column[a:b] - start] = 1
            common += has @ has.T
        linked = common >= THRESHOLD * (size[:, None] + size[None, :] - common) - 1e-3
        np.fill_diagonal(linked, False)
        block = group["block"].to_numpy()
        if group["one"].iloc[0] != group["other"].iloc[0]:
            linked &= block[:, None] != block[None, :]
        nodes = group["node"].to_numpy()
        root = nodes.copy()
        while True:
            # The smallest root among the neighbours, taken over until nothing changes.
            least = np.minimum(root, np.where(linked, root[None, :], np.iinfo(np.int64).max).min(1))
            if (least == root).all():
                break
            root = least
        links = linked @ group["copies"].to_numpy()
        yield pd.DataFrame({"node": nodes, "root": root, "links": links})[links > 0]


def link_near_copies(docs: DataFrame) -> DataFrame:
    """A row for each document: ``node`` (its text), ``root`` (its class of near copies), ``class_id`` (the smallest
    ``doc_id`` that links lead to) and ``n_links`` (how many other documents are linked to it, copies included).

    Texts of fewer than five words are linked if their words are equal, texts without words to each other. A
    missing text counts as empty. Rows without ``doc_id`` are compared too; a class of such rows only has no id.
    """
    signed = written(_signatures(docs, prefix_length()))
    nodes = written(
        signed.groupBy("node").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("copies"),
            F.any_value("signature").alias("signature"), F.any_value("prefixes").alias("prefixes"),
        )
    )
    groups = grouped_by_prefix(nodes, JOINS_FROM, LEADS_BELOW, LEADERS_JOIN_FROM)
    sizes = groups.groupBy("root").agg(F.count("*").alias("size"))
    members = (
        groups.join(sizes, "root")
        .join(nodes.select("node", "first_id", "copies"), "node")
        .withColumn("blocks", F.ceil(F.col("size") / BLOCK).cast("int"))
        .withColumn("block", F.pmod(F.hash("node"), F.col("blocks")))
    )
    first = F.col("doc_id").cast("long").alias("first")
    texts = docs.select(text_node().alias("node"), first, F.col("text").cast("string"))
    # A block meets itself and each other block of its group once.
    others = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda b: F.struct(F.least(b, "block").alias("one"), F.greatest(b, "block").alias("other")),
    )
    blocks = (
        texts.join(members, "node")
        .where(F.col("first").eqNullSafe(F.col("first_id")))
        .select("node", "text", "copies", "root", "block", F.explode(others).alias("pair"))
        .select("node", "text", "copies", "root", "block", "pair.one", "pair.other")
        .repartition("root", "one", "other")
        .sortWithinPartitions("root", "one", "other", "node")
    )
    linked = written(blocks.mapInPandas(compare_block, "node long, root long, links long"))
    counts = linked.groupBy("node").agg(F.sum("links").alias("links"))
    labelled = nodes.select("node", "first_id", "copies").join(connected(linked.select("node", "root")), "node", "left")
    labelled = labelled.withColumn("root", F.coalesce("root", "node")).join(counts, "node", "left")
    classes = labelled.groupBy("root").agg(F.min("first_id").alias("class_id"))
    links = (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    found = labelled.join(classes, "root").select("node", "root", "class_id", links)
    return signed.select("doc_id", "node").join(found, "node").select("doc_id", "node", "root", "class_id", "n_links")


def keep_one_of_each_class(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each class of near copies: the one with the smallest ``doc_id``."""
    linked = link_near_copies(docs)
    # Unrelated classes may have the same smallest id, or none, so the root tells them apart.
    chosen = linked.where(F.col("doc_id").eqNullSafe(F.col("class_id"))).groupBy("root", "class_id")
    # Ids may repeat, so the text belongs to what identifies a row.
    chosen = chosen.agg(F.min("node").alias("node"))
    row = free_name(docs, "row")
    keyed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias(row), text_node().alias("node"))
    keyed = keyed.withColumn("class_id", F.col(f"{row}.doc_id").cast("long"))
    same = (F.coalesce(keyed["class_id"], F.lit(0)) == F.coalesce(chosen["class_id"], F.lit(0))) & (keyed["node"] == chosen["node"])
    found = keyed.join(chosen, same & keyed["class_id"].eqNullSafe(chosen["class_id"]), "left_semi")
    return found.groupBy("class_id", "node").agg(F.first(row).alias(row)).select(f"{row}.*")
