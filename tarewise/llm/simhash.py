"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has a bit set where more than half of its word
shingles' hashes do. Documents are near duplicates when their fingerprints
differ in at most ``radius`` bits, directly or over others.

Every pair of distinct fingerprints that can be that close is compared exactly,
tile by tile, with numpy's exclusive-or and bit counts. A tile holds the
fingerprints with the same population counts in each of ``segments`` parts of
the fingerprint. Two fingerprints ``r`` bits apart have counts that differ by at
most ``r`` in all, so a tile meets only the tiles within that radius; all other
tile pairs are skipped unseen. With 8 parts and radius 2 that leaves about one
pair in 4000. More parts suit larger corpora: tiles shrink, and each fingerprint
visits more of them.

Equal fingerprints are merged before the comparison, and a tile hands on one
link for each fingerprint instead of all pairs, so large groups of copies cost
no more than others. A tile must fit in a task at 16 bytes a fingerprint.

Texts without words (null, empty, blank) have fingerprint zero and are linked
like any other. Repeated rows are kept. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarewise.llm.components import components, local_roots
from tarewise.session import shared_dir

SHINGLE = 3
RADIUS = 2
SEGMENTS = 8
BLOCK = 10_000
_PAIRS_AT_ONCE = 1 << 20


def simhash(text: str | None, shingle: int = SHINGLE) -> int:
    """The 64-bit fingerprint of one text, as a signed integer."""
    # On bytes, lower() and split() touch ASCII letters and ASCII white space only.
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False)) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), "<u8")
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        votes += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<i8")[0])


def _text_hash(text_col: str) -> Column:
    return F.xxhash64(F.coalesce(F.col(text_col).cast("string"), F.lit("")))


def with_fingerprints(docs: DataFrame, shingle: int = SHINGLE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, text_hash, bits): the fingerprint of every text as a bigint, and a hash that tells rows with equal ids apart."""

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [simhash(t.as_py(), shingle) for t in batch.column(2)]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(found, pa.int64())], names=["doc_id", "text_hash", "bits"])

    texts = docs.select(F.col(id_col).cast("bigint"), _text_hash(text_col), F.col(text_col).cast("string"))
    return texts.mapInArrow(bits, "doc_id bigint, text_hash bigint, bits bigint")


def _tile(bits: Column, segments: int, radius: int) -> Column:
    """The tile of a fingerprint: one digit for each part's population count, raised so that none can fall below 0."""
    width, base = 64 // segments, 64 // segments + 2 * radius + 1
    tile = F.lit(0).cast("bigint")
    for i in range(segments):
        part = F.shiftrightunsigned(bits, i * width).bitwiseAND(F.lit((1 << width) - 1).cast("bigint"))
        tile = tile * base + F.bit_count(part) + radius
    return tile


def tile_steps(segments: int, radius: int) -> list[int]:
    """Differences from a tile to itself and to the later tiles whose counts differ by at most ``radius`` in all."""
    base = 64 // segments + 2 * radius + 1
    steps = {0}
    for k in range(1, min(radius, segments) + 1):
        for places in combinations(range(segments), k):
            for moves in product([m for m in range(-radius, radius + 1) if m], repeat=k):
                if sum(map(abs, moves)) <= radius:
                    steps.add(sum(m * base**p for m, p in zip(moves, places, strict=True)))
    return sorted(s for s in steps if s >= 0)


def tile_links(tiles: np.ndarray, bits: np.ndarray, own: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints within ``radius`` of an own fingerprint of their tile.

    The rows are sorted by tile, own fingerprints first. Each row links to at
    most one other, the first of those it is joined with.
    """
    starts = np.flatnonzero(np.diff(tiles, prepend=tiles[0] - 1))
    sizes = np.diff(starts, append=len(tiles))
    owners = np.add.reduceat(own.astype(np.int64), starts)
    # Row i meets the own rows of its tile that come before it.
    first = np.repeat(starts, sizes)
    meets = np.minimum(np.arange(len(tiles)) - first, np.repeat(owners, sizes))
    rows = np.flatnonzero(meets)
    a, b = np.empty(0, np.int64), np.empty(0, np.int64)
    at, done = 0, 0
    while at < len(rows):
        # Whole rows while they fit, or a part of one row's partners.
        reach = np.cumsum(meets[rows[at : at + _PAIRS_AT_ONCE]]) - done
        n = int(np.searchsorted(reach, _PAIRS_AT_ONCE, "right"))
        if n:
            some, lows = rows[at : at + n], np.zeros(n, np.int64)
            lows[0] = done
            counts = meets[some] - lows
            at, done = at + n, 0
        else:
            some, lows, counts = rows[at : at + 1], np.array([done]), np.array([_PAIRS_AT_ONCE])
            done += _PAIRS_AT_ONCE
        left = np.repeat(some, counts)
        right = np.arange(len(left)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(first[some] + lows, counts)
        # Unsigned, as numpy counts the bits of a negative number's absolute value.
        near = np.bitwise_count((bits[left] ^ bits[right]).view(np.uint64)) <= radius
        if near.any():
            nodes, ends = np.unique(np.concatenate((a, b, left[near], right[near])), return_inverse=True)
            half = len(ends) // 2
            k = len(a)
            roots = local_roots(len(nodes), np.concatenate((ends[:k], ends[2 * k : k + half])), np.concatenate((ends[k : 2 * k], ends[k + half :])))
            apart = roots != np.arange(len(nodes))
            a, b = nodes[apart], nodes[roots[apart]]
    return a, b


def _cut_tiles(tiled: DataFrame, homes: DataFrame, visits: Column, n_visits: int, block: int) -> DataFrame:
    """``tiled`` with each large tile replaced by tiles for all pairs of its blocks.

    One block holds fingerprints of the tile, the other those that visit it, both
    dealt by hash. The fingerprints of other blocks visit too. New tiles are
    numbered by hash: should two share a number, they are merely compared as one.
    """
    seen = homes.select("home", "n", F.explode(visits).alias("step")).groupBy((F.col("home") + F.col("step")).alias("tile"))
    sizes = seen.agg(F.sum(F.when(F.col("step") == 0, F.col("n")).otherwise(0)).alias("owners"), F.sum("n").alias("all"))
    large = sizes.select(
        "tile",
        F.greatest(F.ceil(F.col("owners") / block), F.lit(1)).alias("lefts"),
        F.ceil(F.col("all") / (block * n_visits)).alias("rights"),
    ).where("lefts > 1 OR rights > 1")
    placed = tiled.join(large, "tile", "left").withColumn("h", F.xxhash64("bits"))
    left, right = F.pmod("h", F.col("lefts")), F.pmod("h", F.col("rights"))

    def place(i: Column, k: Column, own: bool) -> Column:
        return F.struct(F.xxhash64("tile", i, k).alias("tile"), F.lit(own).alias("own"))

    as_owner = F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("rights") - 1), lambda k: place(left, k, True))
    elsewhere = F.filter(F.sequence(F.lit(0).cast("bigint"), F.col("lefts") - 1), lambda i: ~F.col("own") | (i != left))
    as_visitor = F.transform(elsewhere, lambda i: place(i, right, False))
    places = F.when(F.col("lefts").isNull(), F.array(F.struct("tile", "own"))).when(F.col("own"), F.concat(as_owner, as_visitor)).otherwise(as_visitor)
    return placed.select("bits", F.explode(places).alias("place")).select("place.tile", "bits", "place.own")


def near_fingerprints(distinct: DataFrame, radius: int = RADIUS, segments: int = SEGMENTS, block: int = BLOCK) -> DataFrame:
    """Links (a, b) between the distinct fingerprints in column ``bits`` that join all those within ``radius`` bits."""
    if 64 % segments:
        raise ValueError("segments must divide 64")
    if (64 // segments + 2 * radius + 1) ** segments >= 1 << 63:
        raise ValueError("segments or radius too large for a 64-bit tile number")
    steps = tile_steps(segments, radius)
    visits = F.array(*[F.lit(s).cast("bigint") for s in steps])
    tiled = distinct.select("bits", _tile(F.col("bits"), segments, radius).alias("home"), F.explode(visits).alias("step"))
    tiled = tiled.select((F.col("home") + F.col("step")).alias("tile"), "bits", (F.col("step") == 0).alias("own"))
    homes = distinct.groupBy(_tile(F.col("bits"), segments, radius).alias("home")).agg(F.count("*").alias("n"))
    if (homes.agg(F.max("n")).first()[0] or 0) > block:
        tiled = _cut_tiles(tiled, homes, visits, len(steps), block)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def linked(columns: list[np.ndarray]) -> pa.RecordBatch:
            a, b = tile_links(*columns, radius)
            return pa.record_batch([pa.array(columns[1][a]), pa.array(columns[1][b])], names=["a", "b"])

        def joined() -> list[np.ndarray]:
            return [np.concatenate([x.column(i).to_numpy(zero_copy_only=False) for x in held]) for i in range(3)]

        for batch in batches:
            if not batch.num_rows:
                continue
            # The last tile may go on in the next batch: hold it back.
            opening = batch.column(0)[0].as_py() if held else None
            if held and batch.column(0)[batch.num_rows - 1].as_py() == opening == held[-1].column(0)[0].as_py():
                held.append(batch)
                continue
            held.append(batch)
            columns = joined()
            cut = int(np.searchsorted(columns[0], columns[0][-1]))
            held = [pa.record_batch([pa.array(c[cut:]) for c in columns], names=["tile", "bits", "own"])]
            if cut:
                yield linked([c[:cut] for c in columns])
        if held:
            yield linked(joined())

    sorted_tiles = tiled.repartition("tile").sortWithinPartitions("tile", F.desc("own"))
    return sorted_tiles.mapInArrow(compare, "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame,
    shingle: int = SHINGLE,
    radius: int = RADIUS,
    segments: int = SEGMENTS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(doc_id, text_hash, bits, component_id) of every document: the smallest id of those it is joined with, itself included."""
    shared_dir(docs.sparkSession)
    prints = with_fingerprints(docs, shingle, id_col, text_col).checkpoint()
    groups = prints.groupBy("bits").agg(F.min("doc_id").alias("least"))
    joined = components(near_fingerprints(groups.select("bits"), radius, segments))
    rooted = groups.join(joined, groups.bits == joined.node, "left").select("bits", "least", F.coalesce("root", "bits").alias("root"))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(least, "root").select("bits", "component_id")
    return prints.join(named, "bits").select("doc_id", "text_hash", "bits", "component_id")


def keep_first(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One document of each group of near duplicates, with all its columns: the one with the smallest id.

    Of several rows of the group with that id one stays. Documents without an id
    are kept.
    """
    found = near_duplicates(docs, id_col=id_col, text_col=text_col, **options).where("doc_id IS NOT NULL")
    gone = found.where("doc_id > component_id")
    repeated = not found.groupBy("doc_id").count().where("count > 1").isEmpty()
    if repeated:
        own = found.where("doc_id = component_id")
        first = own.groupBy("doc_id").agg(F.min("text_hash").alias("first"))
        gone = gone.union(own.join(first, "doc_id").where("text_hash > first").select(*gone.columns))
    hashed = docs.select(F.struct("*").alias("row"), F.col(id_col).cast("bigint").alias("doc_id"), _text_hash(text_col).alias("text_hash"))
    kept = hashed.join(gone.select("doc_id", "text_hash").distinct(), ["doc_id", "text_hash"], "left_anti")
    if repeated:
        copy = F.row_number().over(Window.partitionBy("doc_id", "text_hash").orderBy("text_hash"))
        kept = kept.where("doc_id IS NULL").union(kept.where("doc_id IS NOT NULL").withColumn("copy", copy).where("copy = 1").drop("copy"))
    return kept.select("row.*")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near duplicates it belongs to."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
