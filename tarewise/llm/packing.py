"""Packing documents into training sequences of several lengths.

Every document is encoded and closed with an end id. Full windows of the
longest length are cut off first; what remains is routed to the shortest tier
(512 to 4096 ids by default) that holds it. Tiers are packed from the longest
to the shortest: each window starts with the longest piece left, its gap is
filled with the longest shorter pieces that fit, and a last piece is cut to
close the window exactly. So windows hold no padding but for one at the end of
each input partition.

Sequences of one tier are dealt to steps of equal size in tokens, so that every
training step does the same amount of work.

Each input partition is packed on its own, in blocks of bounded size: nothing is
shuffled, no key gathers in one task, and a recomputed partition gives the same
sequences. Long texts are cut, never dropped. Null and empty texts are documents
of one end id; an empty table gives an empty result. Only the id and text
columns are read, so other columns may have any names.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarewise.llm.encoding import TextEncoder, vocabulary_path

TIERS = (512, 1024, 2048, 4096)
END_ID = 2
STEP_TOKENS = 32_768
_BLOCK_TOKENS = 2_000_000

PIECES = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
    "offset bigint, window bigint, step_id bigint, ids binary"
)

# A piece is (length, document index, first id); lists of pieces are kept in ascending order.
Piece = tuple[int, int, int]


def fill_windows(lengths: Sequence[int], tiers: Sequence[int], last: bool) -> tuple[list[tuple[int, list[Piece]]], list[Piece]]:
    """Windows (tier, pieces) over documents of these ``lengths``, and the pieces left over.

    Every window is full. With ``last``, the leftovers are cut into full windows
    too, and only what is shorter than the shortest tier becomes a window that is
    not full, so nothing is left.
    """
    top = tiers[-1]
    windows: list[tuple[int, list[Piece]]] = []
    rest: list[Piece] = []
    for doc, n in enumerate(lengths):
        whole = n - n % top
        windows += [(top, [(top, doc, at)]) for at in range(0, whole, top)]
        if n > whole:
            rest.append((n - whole, doc, whole))
    rest.sort()
    left: list[Piece] = []
    while rest:
        first = rest.pop()
        tier = next(t for t in tiers if t >= first[0])
        window, gap = [first], tier - first[0]
        while gap and rest:
            fits = bisect_right(rest, (gap, len(lengths), 0)) - 1
            if fits >= 0:
                window.append(rest.pop(fits))
                gap -= window[-1][0]
            else:
                n, doc, at = rest.pop()
                window.append((gap, doc, at))
                more = (n - gap, doc, at + gap)
                rest.insert(bisect_right(rest, more), more)
                gap = 0
        if gap:
            left = window
        else:
            windows.append((tier, window))
    while last and left:
        total = sum(n for n, _, _ in left)
        tier = max((t for t in tiers if t <= total), default=total)
        window, gap = [], tier
        while gap:
            n, doc, at = left.pop(0)
            window.append((min(n, gap), doc, at))
            if n > gap:
                left.insert(0, (n - gap, doc, at + gap))
            gap -= window[-1][0]
        windows.append((tier, window))
    return windows, left


def pack_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    end_id: int = END_ID,
    tiers: Sequence[int] = TIERS,
    step_tokens: int = STEP_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The pieces of all sequences: whose ids they hold, where they lie, and the ids.

    ``start`` counts the document's ids before the piece, ``offset`` the
    sequence's; ``window`` is the length of the sequence, ``step_id`` the step it
    belongs to, ``ids`` the piece's ids as little-endian unsigned 32-bit integers.
    """
    path, tiers, end = vocabulary_path(tokenizer), sorted(tiers), end_id.to_bytes(4, "little")
    schema = pa.schema(
        [(c, pa.int64()) for c in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "window", "step_id")]
        + [("ids", pa.binary())]
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = TextEncoder(path)
        first_id = TaskContext.get().partitionId() << 33
        made: Counter = Counter()
        steps: dict[int, int] = {}
        # Documents of the block: (doc_id, ids from `skipped` on, skipped ids, ids in all).
        block: list[tuple[int | None, bytes, int, int]] = []

        def flush(last: bool) -> Iterator[pa.RecordBatch]:
            windows, left = fill_windows([len(ids) // 4 for _, ids, _, _ in block], tiers, last)
            rows: list[tuple] = []
            for tier, window in windows:
                sequence = first_id + made["sequences"]
                made["sequences"] += 1
                if made[tier] % max(1, step_tokens // tier) == 0:
                    steps[tier] = first_id + made["steps"]
                    made["steps"] += 1
                made[tier] += 1
                offset = 0
                for n, doc, at in window:
                    key, ids, skipped, total = block[doc]
                    rows.append((key, skipped + at, n, total, sequence, offset, tier, steps[tier], ids[4 * at : 4 * (at + n)]))
                    offset += n
            kept = [(block[doc][0], block[doc][1][4 * at : 4 * (at + n)], block[doc][2] + at, block[doc][3]) for n, doc, at in left]
            block[:] = kept
            for i in range(0, len(rows), 2000):
                columns = zip(*rows[i : i + 2000], strict=True)
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

        size = 0
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                for key, ids in zip(part.column(0).to_pylist(), encode(part.column(1).to_pylist()), strict=True):
                    block.append((key, ids + end, 0, len(ids) // 4 + 1))
                    size += len(ids) // 4 + 1
                if size >= _BLOCK_TOKENS:
                    yield from flush(False)
                    size = 0
        yield from flush(True)

    return docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string")).mapInArrow(pack, PIECES)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 ids, one row per piece with the checksum of its ids."""
    pieces = pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "window", "step_id"
    )
