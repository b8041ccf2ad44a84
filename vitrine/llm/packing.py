"""Pack tokenized documents into training sequences of several context sizes.

Each document is routed to the smallest context size that holds what is left after its full windows. Long
windows are packed first and their gaps filled from the shorter tiers, largest piece first. What the shorter
tiers still hold then fills windows of their own size to the last token, cutting a document where a window ends.
Windows of one size form step groups of equally many tokens, so that each training step costs the same.

Every task packs the documents it reads and keeps only a bounded number of open pieces, so nothing is shuffled.
A task leaves at most one padded window of leftovers behind.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.tokens import TextEncoder, read_added_tokens, read_vocabulary
from vitrine.llm.words import in_chunks

#: Context sizes, longest first. Each is a power of two.
CONTEXTS = (2048, 1024, 512, 256)
#: The id that ends each document.
END_ID = 1
#: Tokens of a step group.
STEP_TOKENS = 1 << 16

# Gaps of fewer tokens are padded rather than closed by cutting a document.
LEAST_CUT = 16
# Open pieces at which a task packs what it holds.
OPEN_PIECES = 4096

PIECES = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, context int, "
    "step_group long, ids binary"
)

Piece = tuple[int, int, int]  # length, document, start within the document


class TieredPacker:
    """Turns document lengths into windows: pairs of a context size and its pieces."""

    def __init__(self, contexts: tuple[int, ...] = CONTEXTS):
        self.contexts = contexts
        self.waiting: dict[int, list[Piece]] = {c: [] for c in contexts}

    def open_pieces(self) -> int:
        return sum(map(len, self.waiting.values()))

    def route(self, piece: Piece) -> None:
        self.waiting[min(c for c in self.contexts if c >= piece[0])].append(piece)

    def add(self, doc: int, tokens: int) -> Iterator[tuple[int, list[Piece]]]:
        """Take in a document; its full windows come back at once."""
        longest = self.contexts[0]
        rest = tokens % longest
        for start in range(0, tokens - rest, longest):
            yield longest, [(longest, doc, start)]
        if rest:
            self.route((rest, doc, tokens - rest))

    def pack(self, last: bool = False) -> Iterator[tuple[int, list[Piece]]]:
        """Windows from the waiting pieces. Pieces that fill no window wait on, unless this is the last call."""
        longest, *shorter = self.contexts
        long_pieces = sorted(self.waiting[longest])
        short_pieces = sorted(p for c in shorter for p in self.waiting[c])
        self.waiting = {c: [] for c in self.contexts}
        while long_pieces:
            window = [long_pieces.pop()]
            gap = longest - window[0][0]
            while gap and (short_pieces or long_pieces):
                fits = bisect_right(short_pieces, (gap, float("inf"), 0)) - 1
                if fits >= 0:
                    piece = short_pieces.pop(fits)
                elif gap < LEAST_CUT:
                    break
                else:
                    length, doc, start = (short_pieces or long_pieces).pop()
                    piece = (gap, doc, start)
                    rest = (length - gap, doc, start + gap)
                    insort(short_pieces if rest[0] <= shorter[0] else long_pieces, rest)
                window.append(piece)
                gap -= piece[0]
            yield longest, window
        for piece in short_pieces:
            self.route(piece)
        for context, below in zip(shorter, [*shorter[1:], None]):
            yield from self._fill_exactly(context, below)
        if last and (left := [p for c in self.contexts for p in self.waiting[c]]):
            self.waiting = {c: [] for c in self.contexts}
            yield longest, left

    def _fill_exactly(self, context: int, below: int | None) -> Iterator[tuple[int, list[Piece]]]:
        window: list[Piece] = []
        gap = context
        for length, doc, start in self.waiting[context]:
            while length >= gap:
                yield context, [*window, (gap, doc, start)]
                length, start, window, gap = length - gap, start + gap, [], context
            if length:
                window.append((length, doc, start))
                gap -= length
        self.waiting[context] = []
        self.waiting[below or context] += window


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """One row per piece of a document, with its place in a sequence and its ``ids`` as little-endian 32-bit
    unsigned integers.

    ``tokenizer_dir`` holds the tokenizer's files; the default is the folder that ``TOKENIZER_DIR`` names. Each
    id lies in exactly one piece. A sequence has at most as many ids as its ``context``; shorter contexts are
    always full. A missing or empty text is packed as its end id alone. Repeated rows are packed as often as
    they occur, a missing ``doc_id`` stays missing, and an empty table gives no rows.
    """
    tokens = read_vocabulary(tokenizer_dir), read_added_tokens(tokenizer_dir)
    tokenizer = docs.sparkSession.sparkContext.broadcast(tokens)

    def pack(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, packer = TextEncoder(*tokenizer.value), TieredPacker()
        open_docs: dict[int, list] = {}  # number of a document -> id, encoded tokens, tokens not yet placed
        numbers = {"sequence": TaskContext.get().partitionId() << 40, "group": TaskContext.get().partitionId() << 40}
        groups: dict[int, list[int]] = defaultdict(lambda: [0, 0])  # context -> its open step group, tokens left

        def rows(windows: Iterable[tuple[int, list[Piece]]]) -> Iterator[tuple]:
            for context, pieces in windows:
                group = groups[context]
                if group[1] <= 0:
                    numbers["group"] += 1
                    group[:] = numbers["group"], STEP_TOKENS
                group[1] -= context
                numbers["sequence"] += 1
                offset = 0
                for length, number, start in pieces:
                    doc = open_docs[number]
                    ids = doc[1][4 * start : 4 * (start + length)]
                    yield doc[0], start, length, len(doc[1]) // 4, numbers["sequence"], offset, context, group[0], ids
                    offset += length
                    doc[2] -= length
                    if not doc[2]:
                        del open_docs[number]

        columns = [c.split()[0] for c in PIECES.split(", ")]
        frame = lambda found: pd.DataFrame(found, columns=columns).astype({"doc_id": "Int64"})
        seen = 0
        for batch in batches:
            doc_ids = iter(batch["doc_id"].astype("Int64"))
            for texts in in_chunks(batch["text"]):
                found: list[tuple] = []
                for ids in encoder.encode(texts):
                    doc_id = next(doc_ids)
                    open_docs[seen] = [doc_id, ids.astype("<u4").tobytes() + END_ID.to_bytes(4, "little"), len(ids) + 1]
                    found += rows(packer.add(seen, len(ids) + 1))
                    seen += 1
                if packer.open_pieces() >= OPEN_PIECES:
                    found += rows(packer.pack())
                yield frame(found)
        yield frame(list(rows(packer.pack(last=True))))

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(pack, PIECES)


def packed_piece_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The pieces of :func:`pack_documents` with a checksum in place of their ids."""
    pieces = pack_documents(docs, tokenizer_dir)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
        "context", "step_group",
    )
