"""Phrases whose words occur together far more often than apart.

A phrase of up to ``max_words`` words counts as a collocation if it occurs at least
``min_count`` times in its language; its score compares that count with the counts of
the two parts that it falls into at its weakest cut. A phrase that mostly occurs inside
a longer one is left out.

Words are counted as Rabin-Karp fingerprints: prefix polynomials over the hashes of a
text's words give the fingerprint of every run of words at once. The shuffle adds up
fingerprints, each with a pointer to one occurrence, and only those that occur often
enough are looked up in the texts and spelled out. Runs of ``n`` words are counted only
where both runs of ``n - 1`` words inside them are frequent, which a table of fixed size
tells; it may let some rare runs pass, never drop a frequent one. A second fingerprint,
taken over other hashes, tells when different phrases share the first one. Those
phrases are then counted by their text.

Words are compared with A-Z in lower case; punctuation and line ends part them. A null
language counts as ``und``, a null text as empty. Repeated rows count as often as they
occur, and rows without an id, or with equal ids, like any other. Ties are ranked by
count and then by name. Texts of any length are read whole, one at a time. An empty table
gives no rows. All counts and scores are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarewise.session import run_dir

MIN_COUNT = 10
MAX_WORDS = 3
INSIDE_PERCENT = 50
TOP = 2000
BORDER = b"\n"
_BASE = 0x9E3779B97F4A7C15
_WRAP = (1 << 64) - 1
_TABLE_BITS = 26
_WORDS_AT_ONCE = 200_000
_KNOWN_WORDS = 300_000
# A-Z in lower case, tab as blank, ".,;:!?" and line ends as border.
_SPELLING = bytes(b + 32 if 0x41 <= b <= 0x5A else 0x20 if b == 9 else 0x0A if b in b".,;:!?\n\x0b\x0c\r" else b for b in range(256))
_COUNTED = "size int, print bigint, low bigint, high bigint, count bigint, doc bigint, place bigint"
_PHRASES = "lang string, size int, phrase string, count bigint"


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a text in lower case, with a border between its pieces."""
    return list(filter(None, (text or b"").translate(_SPELLING).replace(BORDER, b" \n ").split(b" ")))


def _seed(lang: str) -> int:
    return xxhash.xxh3_64_intdigest(lang.encode())


def phrase_print(words: list[bytes], lang: str, bits: int = 64) -> int:
    """The fingerprint of a phrase in a language, as an unsigned integer of ``bits`` bits."""
    hashes = (int.from_bytes(xxhash.xxh3_128_digest(w)[:8], "little") for w in words)
    value = sum(h * pow(_BASE, k, 1 << 64) for k, h in enumerate(hashes))
    return ((value ^ _seed(lang)) & _WRAP) >> (64 - bits)


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``, modulo 2^64."""
    found = np.full(n, base, np.uint64)
    found[:1] = 1
    return np.cumprod(found, out=found)


class _Words(dict):
    """Numbers the words it meets and keeps their hashes, 128 bits each."""

    def __init__(self) -> None:
        self.hashes = bytearray(16)
        self[BORDER] = 0

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.hashes) // 16
        self.hashes += xxhash.xxh3_128_digest(word)
        return number


class _Stretch(NamedTuple):
    """Several texts' words in a row: their first and second hashes, and for each word its text and its place there."""

    words: list[bytes]
    border: np.ndarray
    hashes: np.ndarray
    text: np.ndarray
    place: np.ndarray
    seeds: np.ndarray

    def prints(self, size: int, which: int = 0) -> np.ndarray:
        """The fingerprint of the run of ``size`` words from each word on."""
        n = max(0, len(self.words) - size + 1)
        prefix = np.zeros(len(self.words) + 1, np.uint64)
        np.cumsum(self.hashes[:, which] * _powers(_BASE, len(self.words)), out=prefix[1:])
        return ((prefix[size:] - prefix[:n]) * _powers(pow(_BASE, -1, 1 << 64), n)) ^ self.seeds[self.text[:n]]

    def runs(self, size: int) -> np.ndarray:
        """Where runs of ``size`` words begin that no border cuts."""
        borders = np.concatenate(([0], np.cumsum(self.border)))
        return np.flatnonzero(borders[size:] == borders[: max(0, len(self.words) - size + 1)])


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Stretch, list[str], np.ndarray]]:
    """The words of (doc, lang, text) rows, with the rows' languages and documents."""
    known = _Words()

    def stretch() -> tuple[_Stretch, list[str], np.ndarray]:
        numbers = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
        hashes = np.frombuffer(bytes(known.hashes), np.uint64).reshape(-1, 2)[numbers]
        text = np.repeat(np.arange(len(sizes)), sizes)
        place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        seeds = np.array([_seed(lang) for lang in langs], np.uint64)
        return _Stretch(words, numbers == 0, hashes, text, place, seeds), langs, np.array(docs, np.int64)

    words, sizes, langs, docs = [], [], [], []
    for batch in batches:
        for doc, lang, text in zip(batch.column(0), batch.column(1), batch.column(2).cast(pa.binary()), strict=True):
            own = words_of(text.as_py())
            words += own
            words.append(BORDER)
            sizes.append(len(own) + 1)
            langs.append(lang.as_py())
            docs.append(doc.as_py())
            if len(words) >= _WORDS_AT_ONCE:
                yield stretch()
                words, sizes, langs, docs = [], [], [], []
                if len(known) > _KNOWN_WORDS:
                    known = _Words()
    if words:
        yield stretch()


def _in_table(table: np.ndarray, prints: np.ndarray) -> np.ndarray:
    return (table[(prints >> np.uint64(70 - _TABLE_BITS)).astype(np.int64)] >> (prints & np.uint64(63))) & np.uint64(1) == 1


def _table_of(prints: DataFrame) -> np.ndarray:
    """A table of 2^26 bits with those of the given fingerprints set."""
    slot = F.shiftrightunsigned("print", 70 - _TABLE_BITS)
    bit = F.expr("shiftleft(1L, CAST(print & 63 AS INT))")
    found = prints.groupBy(slot.alias("slot")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(1 << (_TABLE_BITS - 6), np.uint64)
    table[found["slot"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return table


def _frequent(texts: DataFrame, size: int, inner: DataFrame | None, min_count: int, bits: int) -> DataFrame:
    """The fingerprints of runs of ``size`` words that occur ``min_count`` times, each with a pointer to one occurrence.

    ``inner`` holds the frequent fingerprints of one word less. With single words comes
    the empty phrase of each language, which counts all words.
    """
    table = texts.sparkSession.sparkContext.broadcast(None if inner is None else _table_of(inner))
    narrow = np.uint64(64 - bits)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found, langs, docs in _stretches(batches):
            at = found.runs(size)
            if table.value is None:
                seeds, first = np.unique(found.seeds, return_index=True)
                n = np.bincount(np.searchsorted(seeds, found.seeds[found.text[at]]), minlength=len(seeds))
                none = np.zeros(len(seeds), np.int64)
                empty = [none.astype(np.int32), (seeds >> narrow).view(np.int64), none, none, n, docs[first], none]
                yield pa.record_batch([pa.array(x) for x in empty], names=[c.split()[0] for c in _COUNTED.split(", ")])
            else:
                inside = _in_table(table.value, found.prints(size - 1) >> narrow << narrow)
                at = at[inside[at] & inside[at + 1]]
            if not len(at):
                continue
            prints = found.prints(size)[at] >> narrow
            order = np.argsort(prints)
            prints, at = prints[order], at[order]
            second = found.prints(size, 1)[at].view(np.int64)
            starts = np.flatnonzero(np.concatenate(([True], prints[1:] != prints[:-1])))
            first = at[starts]
            columns = [
                np.full(len(starts), size, np.int32),
                prints[starts].view(np.int64),
                np.minimum.reduceat(second, starts),
                np.maximum.reduceat(second, starts),
                np.diff(starts, append=len(at)),
                docs[found.text[first]],
                found.place[first],
            ]
            yield pa.record_batch([pa.array(x) for x in columns], names=[c.split()[0] for c in _COUNTED.split(", ")])

    # All values of one row, so the pointer belongs to the fingerprint.
    pointer = [F.first(c).alias(c) for c in ("doc", "place")]
    summed = texts.mapInArrow(counted, _COUNTED).groupBy("size", "print")
    summed = summed.agg(F.min("low").alias("low"), F.max("high").alias("high"), F.sum("count").alias("count"), *pointer)
    return summed.where(F.col("count") >= min_count)


def _spelled(texts: DataFrame, frequent: DataFrame, bits: int) -> DataFrame:
    """The phrases that the pointers of frequent fingerprints lead to, checked against their fingerprints."""
    pointers = frequent.groupBy("doc").agg(F.collect_list(F.struct("size", "print", "count", "place")).alias("found"))

    def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for lang, text, found in zip(batch.column(0), batch.column(1).cast(pa.binary()), batch.column(2), strict=True):
                lang, words = lang.as_py(), words_of(text.as_py())
                for x in found.as_py():
                    phrase = words[x["place"] : x["place"] + x["size"]]
                    if phrase_print(phrase, lang, bits) == x["print"] & _WRAP:
                        rows.append((lang, x["size"], b" ".join(phrase).decode(), x["count"]))
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            kinds = [pa.string(), pa.int32(), pa.string(), pa.int64()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["lang", "size", "phrase", "count"])

    return texts.join(pointers, "doc").select("lang", "text", "found").mapInArrow(spelled, _PHRASES).distinct()


def _recounted(texts: DataFrame, size: int, shared: DataFrame, min_count: int, bits: int) -> DataFrame:
    """Frequent phrases of ``size`` words with one of the ``shared`` fingerprints, counted by their text."""
    table = texts.sparkSession.sparkContext.broadcast(_table_of(shared.withColumn("print", F.shiftleft("print", 64 - bits))))
    narrow = np.uint64(64 - bits)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found, langs, _ in _stretches(batches):
            at = found.runs(size)
            at = at[_in_table(table.value, found.prints(size)[at] >> narrow << narrow)]
            phrases = pa.array([b" ".join(found.words[i : i + size]) for i in at.tolist()], pa.binary()).cast(pa.string())
            columns = [pa.array(langs, pa.string()).take(pa.array(found.text[at])), pa.array(np.full(len(at), size, np.int32)), phrases]
            yield pa.record_batch([*columns, pa.array(np.ones(len(at), np.int64))], names=["lang", "size", "phrase", "count"])

    summed = texts.mapInArrow(counted, _PHRASES).groupBy("lang", "size", "phrase").agg(F.sum("count").alias("count"))
    return summed.where(F.col("count") >= min_count)


def frequent_phrases(
    docs: DataFrame,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    bits: int = 64,
) -> DataFrame:
    """(lang, size, phrase, count) of all phrases of up to ``max_words`` words that occur ``min_count`` times in a language.

    The empty phrase, of size 0, counts all words of its language. ``bits`` is the
    width of a fingerprint.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    doc = F.coalesce(F.col(id_col).cast("bigint"), F.xxhash64(text))
    texts = docs.select(doc.alias("doc"), F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), text.alias("text"))
    folder, levels, recounted = run_dir(spark, "phrases"), [], []
    for size in range(1, max_words + 1):
        inner = None
        if levels:
            inner = levels[-1].where(F.col("size") == size - 1).withColumn("print", F.shiftleft("print", 64 - bits))
        _frequent(texts, size, inner, min_count, bits).write.parquet(f"{folder}/{size}")
        levels.append(spark.read.schema(_COUNTED).parquet(f"{folder}/{size}"))
        shared = levels[-1].where("low != high")
        if not shared.isEmpty():
            recounted.append(_recounted(texts, size, shared, min_count, bits))
    spelled = _spelled(texts, reduce(DataFrame.union, levels).where("low = high"), bits)
    # The table of shared fingerprints lets some others pass, which are then found twice with the same count.
    return reduce(DataFrame.union, recounted, spelled).distinct() if recounted else spelled


def _joined(words: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(phrases: DataFrame, inside_percent: int = INSIDE_PERCENT, top: int = TOP) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` collocations of each language by score.

    ``phrases`` comes from :func:`frequent_phrases`. ``a`` is a phrase's count, ``l`` and
    ``r`` are those of its parts, ``n`` that of all words. The score is a million times
    ``a² / (l · r)``, rounded down. A phrase is left out if a longer one around it
    occurs at least ``inside_percent`` times as often.
    """
    words = F.split("phrase", " ")
    several = phrases.where("size > 1").withColumn("words", words)
    cuts = several.withColumn("k", F.explode(F.expr("sequence(1, size - 1)")))
    cuts = cuts.withColumns({"left": _joined(F.col("words"), F.lit(1), F.col("k")), "right": _joined(F.col("words"), F.col("k") + 1, F.col("size"))})
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.where("size > 0").select("lang", F.col("phrase").alias(side), F.col("count").alias(name)), ["lang", side])
    exact = "decimal(38,0)"
    score = F.call_function("div", F.lit(10**6).cast("decimal(7,0)") * (F.col("count").cast("decimal(15,0)") * F.col("count").cast("decimal(15,0)")), (F.col("l").cast("decimal(19,0)") * F.col("r").cast("decimal(19,0)")).cast(exact))
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", F.col("count").alias("a")).agg(weakest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    inner = several.where("size > 2").withColumn("length", F.explode(F.expr("sequence(2, size - 1)")))
    inner = inner.withColumn("start", F.explode(F.expr("sequence(1, size - length + 1)")))
    inner = inner.groupBy("lang", _joined(F.col("words"), F.col("start"), F.col("length")).alias("phrase")).agg(F.max("count").alias("around"))
    own = scored.join(inner, ["lang", "phrase"], "left").where(F.coalesce(F.col("around") * 100 < F.col("a") * inside_percent, F.lit(True)))

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = own.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= top)
    total = phrases.where("size = 0").select("lang", F.col("count").alias("n"))
    return ranked.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def mined_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 2000 collocations of each language in the documents."""
    folder = run_dir(spark, "frequent-phrases")
    frequent_phrases(spark.read.parquet(f"{data_dir}/documents.parquet")).write.parquet(folder)
    return collocations(spark.read.schema(_PHRASES).parquet(folder))
