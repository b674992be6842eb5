"""Token ids of a corpus as Parquet files for selective reads.

The files hold the documents in ascending id order: an id, where its tokens
start, how many there are, and the tokens as a list column. Ids are
dictionary-encoded (a vocabulary fits one dictionary page), the sorted metadata
columns delta-encoded. Small row groups and pages with column indexes let a
reader fetch one range of documents, or only the metadata, without the rest.

Documents are dealt by ranges of their id, so no task holds a group of unbounded
size. Null and empty texts are documents of one end id; rows with a repeated id
are kept, ordered by text; a null id comes first. An empty table gives a folder
without rows. Only the id and text columns are read.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarewise.llm.encoding import text_encoder, vocabulary_path
from tarewise.session import run_dir

END_ID = 1
WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#part_start": "false",
    "parquet.enable.dictionary#n_tokens": "false",
}
_STORED = "part int, doc_id bigint, part_start bigint, n_tokens bigint, tokens array<int>"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str | None = None,
    end_id: int = END_ID,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Encode every text, close it with ``end_id`` and write all ids to the new ``folder``."""
    path, end = vocabulary_path(tokenizer), end_id.to_bytes(4, "little")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, start = text_encoder(path), TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                ids = [x + end for x in encode(rows.column(1).to_pylist())]
                counts = np.array([len(x) // 4 for x in ids], np.int64)
                ends = counts.cumsum()
                tokens = pa.ListArray.from_arrays(
                    pa.array(np.concatenate(([0], ends)).astype(np.int32)), pa.array(np.frombuffer(b"".join(ids), "<i4"))
                )
                columns = [pa.array(np.full(len(ids), part, np.int32)), rows.column(0), pa.array(start + ends - counts), pa.array(counts), tokens]
                yield pa.record_batch(columns, names=["part", "doc_id", "part_start", "n_tokens", "tokens"])
                start += int(ends[-1])

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encoded, _STORED).write.options(**WRITE_OPTIONS).parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, tokens) as written; ``start`` counts all ids of the documents before.

    The total of each file is gathered first: one number per file.
    """
    stored = spark.read.schema(_STORED).parquet(folder)
    totals = {r["part"]: r["n"] for r in stored.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect()}
    before, starts = 0, []
    for part in range(max(totals, default=-1) + 1):
        starts.append(before)
        before += totals.get(part, 0)
    shift = F.lit(np.array(starts, np.int64))[F.col("part")] if starts else F.lit(0)
    return stored.select("doc_id", (shift + F.col("part_start")).alias("start"), "n_tokens", "tokens")


def with_checksums(tokens: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of rows from :func:`read_token_files`."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("tokens")
            at, ids = lists.offsets.to_numpy(), lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
            crc = pa.array([zlib.crc32(ids[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)], pa.int64())
            n = pa.array(np.diff(at).astype(np.int64))
            yield pa.record_batch([batch.column("doc_id"), batch.column("start"), n, crc], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.select("doc_id", "start", "tokens").mapInArrow(sums, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def stored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents in id order, read the files back and return the checksum of each document."""
    folder = run_dir(spark, "tokens")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), folder)
    return with_checksums(read_token_files(spark, folder))
