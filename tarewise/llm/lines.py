"""Removal of lines that many documents share.

A line is compared without white space at its ends and with A-Z in lower case. A
line of at least ``min_chars`` characters that at least ``min_documents`` documents
hold stays only in the last of them, the one with the largest id.

The lines' 128-bit keys live in sorted runs, each with the number of documents that
hold a key and the last of them. Documents come in batches, from the largest ids
down. A batch adds a run of its own and is merged with all runs: of its lines, those
without a later holder are safe for good, the others go if the line turns out to be
common. Runs have levels; as soon as a level holds ``fanout`` runs, they are merged to
one of the next level, so a batch meets few runs however many came before. Runs lie in
the shared folder, and a lost executor costs one step of one batch.

A line that a third of all documents hold is one key of every run; its holders are
dealt out anew where they meet it, as the planner splits large keys of a join.

Null and empty texts are one empty line. A repeated row counts as a document of its
own, and rows with equal ids keep or lose a line together. A row without an id counts
as a holder but keeps all its lines. Very long texts are read whole. An empty table
gives no rows. Only the id and text columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarewise.session import run_dir

MIN_CHARS = 40
MIN_DOCUMENTS = 5
BATCHES = 4
FANOUT = 2


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """The key of a line, or None if it is too short to be compared."""
    # On bytes, strip() and lower() touch ASCII characters only.
    line = line.strip().lower()
    if len(line) < min_chars or (not line.isascii() and len(line.decode("utf-8", "replace")) < min_chars):
        return None
    return xxhash.xxh3_128_digest(line)


def line_keys(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(doc_id, key): each document's different lines of at least ``min_chars`` characters. Takes (doc_id, text)."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(batch.column(1).cast(pa.binary())):
                own = {line_key(line, min_chars) for line in (text.as_py() or b"").split(b"\n")} - {None}
                rows += [row] * len(own)
                found += own
            yield pa.record_batch([batch.column(0).take(pa.array(rows, pa.int64())), pa.array(found, pa.binary())], names=["doc_id", "key"])

    return docs.select("doc_id", "text").mapInArrow(keys, "doc_id bigint, key binary")


def _merged(runs: DataFrame) -> DataFrame:
    """One row for each key of several runs."""
    return runs.groupBy("key").agg(F.sum("documents").alias("documents"), F.max("last").alias("last"))


class LineRuns:
    """Levelled sorted runs of line keys under a folder of their own."""

    def __init__(self, spark: SparkSession, fanout: int = FANOUT):
        self.spark, self.fanout = spark, fanout
        self.folder, self.written = run_dir(spark, "line-runs"), 0
        self.levels: list[list[DataFrame]] = []

    def _write(self, run: DataFrame) -> DataFrame:
        path, self.written = f"{self.folder}/{self.written}", self.written + 1
        run.sortWithinPartitions("key").write.parquet(path)
        return self.spark.read.schema("key binary, documents bigint, last bigint").parquet(path)

    def add(self, lines: DataFrame) -> None:
        """Add a run with the keys of a batch's lines (doc_id, key), and merge the levels that are full."""
        run = self._write(lines.groupBy("key").agg(F.count("*").alias("documents"), F.max("doc_id").alias("last")))
        for level in self.levels:
            level.append(run)
            if len(level) < self.fanout:
                return
            run = self._write(_merged(reduce(DataFrame.union, level)))
            level.clear()
        self.levels.append([run])

    def rows(self) -> DataFrame:
        """(key, documents, last): all runs below each other."""
        return reduce(DataFrame.union, [run for level in self.levels for run in level])

    def totals(self) -> DataFrame:
        """(key, documents, last) with one row for each key."""
        return self._write(_merged(self.rows()))


def _batch_of(docs: DataFrame, batches: int) -> Column:
    """The batch of a document: 0 for the largest ids."""
    bounds = docs.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)])).first()[0] or []
    return reduce(Column.__add__, [F.when(F.col("doc_id") > b, 0).otherwise(1) for b in bounds], F.lit(0))


def common_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS, batches: int = BATCHES, fanout: int = FANOUT) -> DataFrame:
    """(doc_id, key) of every line that its document loses. Takes (doc_id, text)."""
    spark = docs.sparkSession
    folder = run_dir(spark, "lines")
    line_keys(docs, min_chars).withColumn("batch", _batch_of(docs, batches)).write.partitionBy("batch").parquet(f"{folder}/all")
    lines = spark.read.schema("doc_id bigint, key binary, batch int").parquet(f"{folder}/all")
    runs = LineRuns(spark, fanout)
    for batch in range(batches):
        own = lines.where(F.col("batch") == batch).select("doc_id", "key")
        runs.add(own)
        known = runs.rows()
        own.join(known, (own["key"] == known["key"]) & (own["doc_id"] < known["last"]), "left_semi").write.parquet(f"{folder}/held-later/{batch}")
    held_later = spark.read.schema("doc_id bigint, key binary").parquet(*[f"{folder}/held-later/{batch}" for batch in range(batches)])
    return held_later.join(runs.totals().where(F.col("documents") >= min_documents), "key", "left_semi")


def drop_common_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
    batches: int = BATCHES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(doc_id, text, n_lines, n_dropped) of every document, its text without the lines that a later document keeps."""
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    dropped = common_lines(texts, min_chars, min_documents, batches).groupBy("doc_id").agg(F.collect_set("key").alias("keys"))

    def kept(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found, counts, gone = [], [], []
            for text, keys in zip(batch.column(1).cast(pa.binary()), batch.column(2), strict=True):
                lines = (text.as_py() or b"").split(b"\n")
                counts.append(len(lines))
                if keys.is_valid:
                    out = set(keys.as_py())
                    lines = [line for line in lines if line_key(line, min_chars) not in out]
                found.append(b"\n".join(lines))
                gone.append(counts[-1] - len(lines))
            columns = [batch.column(0), pa.array(found, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()), pa.array(gone, pa.int64())]
            yield pa.record_batch(columns, names=["doc_id", "text", "n_lines", "n_dropped"])

    joined = texts.join(dropped, "doc_id", "left").select("doc_id", "text", "keys")
    return joined.mapInArrow(kept, "doc_id bigint, text string, n_lines bigint, n_dropped bigint")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of lines, number of dropped lines and checksum of the remaining text of every document."""
    found = drop_common_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
