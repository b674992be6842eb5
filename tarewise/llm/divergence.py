"""How far the sources of a language differ in their vocabulary.

Each source of a language, and the language as a whole, gives every common term a
share of a billion, smoothed so that no share is 0. Two sources diverge by the sum of
``(p - q)² / (p + q)`` over all common terms; the terms that mark a source are those
that it uses more than its language does, by the same measure.

The counts form a matrix of sources and terms that is mostly zero. It is cut into
blocks of at most about ``BLOCK_TERMS`` terms and ``BLOCK_SOURCES`` sources, and a task
holds the blocks of two groups of sources as a K²-tree: a quadrant without counts is
not cut further. Two sources start out with the price of a term that both lack, times
the number of terms, which settles all empty quadrants at once. The other leaves are
visited for all pairs of sources together and put right what differs. No task sees
more than two blocks, however many sources and terms there are.

A term is a run of letters: A to Z in either case, which counts as equal, and all
characters beyond ASCII. Null text, language and source count as empty. Repeated rows
count as often as they occur. Equal values are ranked by name. A source without common
terms diverges from the others by what smoothing leaves; a language without common
terms gives 0 for every pair. An empty table gives no rows. All arithmetic is exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarewise.session import run_dir

MIN_DOCUMENTS = 10
TOP_TERMS = 10
BLOCK_TERMS = 8192
BLOCK_SOURCES = 64
_LEAF = 8
_LEAVES_AT_ONCE = 4096
_HELD_TERMS = 300_000
_LETTERS = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, count, documents), summed up within each task only. Takes (lang, source, text)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict = defaultdict(Counter)
        documents: dict = defaultdict(Counter)

        def rows() -> Iterator[pa.RecordBatch]:
            for (lang, source), found in counts.items():
                n, terms = len(found), pa.array(found.keys(), pa.binary()).cast(pa.string())
                held = documents[lang, source]
                names = [pa.repeat(pa.scalar(x, pa.string()), n) for x in (lang, source)]
                numbers = [pa.array(found.values(), pa.int64()), pa.array(map(held.__getitem__, found), pa.int64())]
                yield pa.record_batch([*names, terms, *numbers], names=["lang", "source", "term", "count", "documents"])
            counts.clear()
            documents.clear()

        for batch in batches:
            langs, sources = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for i, text in enumerate(batch.column(2).cast(pa.binary())):
                group, terms = (langs[i], sources[i]), text.as_py().translate(_LETTERS).split()
                counts[group].update(terms)
                documents[group].update(set(terms))
                if i % 200 == 0 and sum(map(len, counts.values())) > _HELD_TERMS:
                    yield from rows()
        yield from rows()

    schema = "lang string, source string, term string, count bigint, documents bigint"
    return docs.select("lang", "source", "text").mapInArrow(counted, schema)


def share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a billion of a term with ``count`` of the ``total`` occurrences of ``terms`` terms."""
    up = (count.cast("decimal(20,0)") + 2) * F.lit(10**9).cast("decimal(10,0)")
    down = total.cast("decimal(20,0)") + terms.cast("decimal(20,0)") * 2
    return F.call_function("div", up, F.greatest(down, F.lit(1))).cast("bigint") + 1


def price(p: Column, q: Column) -> Column:
    """What a term with the shares ``p`` and ``q`` adds to the divergence."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def _prices(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def pair_prices(shares: np.ndarray, used: np.ndarray, absent: np.ndarray) -> np.ndarray:
    """For every two rows, what their columns add to the price that two absent terms have.

    ``shares`` holds the share of each source (row) for each term (column),
    ``used`` where a count stands behind it, and ``absent`` the share of a term
    that the source lacks. Entries below the diagonal of leaves are left out.
    """
    levels = max(1, int(max(shares.shape) - 1)).bit_length()
    size = max(_LEAF, 1 << levels)
    height = -(-shares.shape[0] // _LEAF) * _LEAF
    width = -(-shares.shape[1] // _LEAF) * _LEAF
    full = np.ones((height, width), np.int64)
    full[: len(absent)] = absent[:, None]
    full[: shares.shape[0], : shares.shape[1]] = shares
    leaves = full.reshape(height // _LEAF, _LEAF, width // _LEAF, _LEAF).swapaxes(1, 2)
    # The tree: for each level, which quadrants hold a count.
    bottom = np.zeros((size // _LEAF, size // _LEAF), bool)
    row, column = np.nonzero(used)
    bottom[row // _LEAF, column // _LEAF] = True
    tree = [bottom]
    while len(tree[-1]) > 1:
        half = len(tree[-1]) // 2
        tree.append(tree[-1].reshape(half, 2, half, 2).any((1, 3)))
    # Quadrants (a, c) and (b, c) are visited together while either holds a count.
    visits = np.zeros((1, 3), np.int64)
    for level in reversed(range(len(tree))):
        a, b, c = visits.T
        visits = visits[(a <= b) & (b << level < height // _LEAF) & (tree[level][a, c] | tree[level][b, c])]
        if level:
            steps = np.indices((2, 2, 2)).reshape(3, -1).T
            visits = (visits[:, None] * 2 + steps).reshape(-1, 3)
    lacking = np.ones(height, np.int64)
    lacking[: len(absent)] = absent
    sums = np.zeros((height // _LEAF, height // _LEAF, _LEAF, _LEAF), np.int64)
    for at in range(0, len(visits), _LEAVES_AT_ONCE):
        a, b, c = visits[at : at + _LEAVES_AT_ONCE].T
        np.add.at(sums, (a, b), _prices(leaves[a, c][:, :, None], leaves[b, c][:, None]).sum(-1))
    seen = np.zeros(sums.shape[:2], np.int64)
    np.add.at(seen, (visits[:, 0], visits[:, 1]), _LEAF)
    both = _prices(lacking[:, None], lacking[None])
    found = sums.swapaxes(1, 2).reshape(height, height) - np.repeat(np.repeat(seen, _LEAF, 0), _LEAF, 1) * both
    return found[: len(absent), : len(absent)]


def _block_pairs(table: pa.Table) -> pa.Table:
    """The part of a block of terms in the divergence of each two sources of two groups."""
    heads = table.filter(pc.is_null(table["term"])).sort_by("number")
    cells = table.filter(pc.is_valid(table["term"]))
    numbers, absent = heads["number"].to_numpy(), heads["share"].to_numpy()
    columns = cells["term"].combine_chunks().dictionary_encode().indices.to_numpy(zero_copy_only=False)
    # Widespread terms first, so that empty quadrants gather at the other end.
    holders = np.bincount(columns, minlength=1)
    place = np.empty(len(holders), np.int64)
    place[np.argsort(-holders, kind="stable")] = np.arange(len(holders))
    row, column = np.searchsorted(numbers, cells["number"].to_numpy()), place[columns]
    shares = np.repeat(absent[:, None], len(holders), 1)
    shares[row, column] = cells["share"].to_numpy()
    used = np.zeros(shares.shape, bool)
    used[row, column] = True
    found = pair_prices(shares, used, absent)
    groups = numbers // BLOCK_SOURCES
    one, other = table["one"][0].as_py(), table["other"][0].as_py()
    a, b = np.nonzero((groups[:, None] == one) & (groups == other) & (numbers[:, None] < numbers))
    values = found[a, b]
    if table["block"][0].as_py() == 0:
        values = values + heads["terms"][0].as_py() * _prices(absent[a], absent[b])
    names = heads["source"].combine_chunks()
    lang = pa.repeat(table["lang"][0], len(a))
    return pa.table([lang, names.take(pa.array(a)), names.take(pa.array(b)), pa.array(values)], names=["lang", "source", "item", "value"])


def _pairs(cells: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value): the divergence of every two sources of a language, once for each."""
    blocks = F.greatest(F.ceil(F.col("terms") / BLOCK_TERMS), F.lit(1))
    own = F.floor(F.col("number") / BLOCK_SOURCES)
    others = F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("sources") - 1) / BLOCK_SOURCES)))
    columns = ["lang", "block", F.least(own, "with").alias("one"), F.greatest(own, "with").alias("other"), "number", "source", "terms", "term", "share"]
    absent = share(F.lit(0), F.col("total"), F.col("terms"))
    heads = groups.withColumns({"share": absent, "term": F.lit(None).cast("string"), "with": others})
    heads = heads.withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)))
    counts = cells.withColumns({"with": others, "block": F.pmod(F.xxhash64("term"), blocks)})
    parts = heads.select(*columns).union(counts.select(*columns)).groupBy("lang", "block", "one", "other")
    once = parts.applyInArrow(_block_pairs, "lang string, source string, item string, value bigint")
    summed = once.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    return summed.union(summed.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))


def source_divergence(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    top_terms: int = TOP_TERMS,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    Part ``pair`` ranks the language's other sources by their divergence, part
    ``term`` the ``top_terms`` terms that mark the source.
    """
    spark = docs.sparkSession
    named = {"lang": lang_col, "source": source_col, "text": text_col}
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for name, c in named.items()])
    of_term = Window.partitionBy("lang", "term")
    counted = term_counts(texts).repartition("lang", "term").groupBy("lang", "term", "source")
    counted = counted.agg(F.sum("count").alias("count"), F.sum("documents").alias("documents")).withColumns(
        {
            "held": F.sum("documents").over(of_term),
            "in_lang": F.sum("count").over(of_term),
            "first": F.row_number().over(of_term.orderBy("source")) == 1,
        }
    )
    folder = run_dir(spark, "term-counts")
    counted.where(F.col("held") >= min_documents).drop("held", "documents").write.parquet(folder)
    kept = spark.read.schema("lang string, term string, source string, count bigint, in_lang bigint, first boolean").parquet(folder)

    sums = kept.groupBy("lang", "source").agg(F.sum("count").alias("total"), F.count_if("first").alias("firsts"))
    of_lang = Window.partitionBy("lang")
    groups = texts.select("lang", "source").distinct().join(sums, ["lang", "source"], "left").na.fill(0)
    groups = groups.select(
        "lang", "source", "total",
        F.sum("firsts").over(of_lang).alias("terms"),
        F.sum("total").over(of_lang).alias("lang_total"),
        F.count("*").over(of_lang).alias("sources"),
        (F.row_number().over(of_lang.orderBy("source")) - 1).cast("bigint").alias("number"),
    )
    cells = kept.join(groups, ["lang", "source"]).withColumn("share", share(F.col("count"), F.col("total"), F.col("terms")))

    in_lang = share(F.col("in_lang"), F.col("lang_total"), F.col("terms"))
    marks = cells.withColumn("q", in_lang).where("share > q")
    marks = marks.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), price(F.col("share"), F.col("q")).alias("value"))
    pairs = _pairs(cells, groups).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = marks.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", F.row_number().over(order)).union(ranked)


def divergence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each source of a language is from the others, and the terms that mark it."""
    return source_divergence(spark.read.parquet(f"{data_dir}/documents.parquet"))
