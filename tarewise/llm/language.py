"""Language identification with a bit-sliced Bloom filter over character n-grams.

Each slot of the filter holds one bit for every language. Looking an n-gram up
in a few slots and joining them with "and" tells at once all languages that hold
the n-gram. A text's n-grams are counted by language, the counts are lowered by
the share that each language's part of the filter reports falsely, and the
language with the most n-grams left is the answer.

The filter is built from a sample of labelled documents of bounded size per
language. An n-gram counts for a language if several of its documents hold it
and no other language uses it much more, so quotations in other languages do no
harm.

Texts that are null or hold no letter are ``und`` with score 0. Ties go to the
first language in alphabetical order. Texts are read whole. Repeated rows are
judged alike; an empty table gives an empty result. Without labelled documents
every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarewise.llm.ngrams import code_points, ngram_hashes

UNKNOWN = "und"
NGRAM = 4
SLOT_BITS = 20
LOOKUPS = 2
DOCS_PER_LANGUAGE = 2000
MIN_DOCS = 3
MIN_SHARE = 0.25


class LanguageFilter(NamedTuple):
    """``slots`` holds a bit for each of ``languages``, 64 to a column; ``false_hits`` is the share of absent n-grams each reports."""

    languages: list[str]
    slots: np.ndarray
    false_hits: np.ndarray


def _letters() -> np.ndarray:
    """For each code point of the first plane, itself if it is a letter, else a blank."""
    return np.array([c if chr(c).isalpha() else 0x20 for c in range(0x10000)], np.uint32)


def _ngrams(text: str, letters: np.ndarray) -> np.ndarray:
    """The n-grams of the text's lower-case words with a blank on each side; none if it has no letter."""
    codes = code_points(f" {text.lower()} ")
    codes = np.where(codes < 0x10000, letters[codes & 0xFFFF], codes)
    above = codes >= 0x10000
    if above.any():
        codes[above] = [c if chr(c).isalpha() else 0x20 for c in codes[above].tolist()]
    blank = codes == 0x20
    codes = codes[~(blank & np.roll(blank, 1)) | (np.arange(len(codes)) == 0)]
    if len(codes) < 3:
        return np.empty(0, np.uint64)
    # A word of one letter with its blanks is shorter than an n-gram: a further blank makes it one.
    return ngram_hashes(np.append(codes, np.uint32(0x20)), NGRAM)


def _slots(hashes: np.ndarray) -> list[np.ndarray]:
    mask = np.uint64((1 << SLOT_BITS) - 1)
    return [((hashes >> np.uint64(i * SLOT_BITS)) & mask).astype(np.int64) for i in range(LOOKUPS)]


def _held(slots: np.ndarray, language: int) -> int:
    """How many of the slots hold the language's bit."""
    return np.count_nonzero(slots[:, language // 64] & np.uint64(1 << language % 64))


def learn_languages(labelled: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageFilter:
    """Build the filter from about ``docs_per_language`` documents of each language (all, where there are fewer)."""
    known = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("lang IS NOT NULL AND text IS NOT NULL")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(counts)
    slots = np.zeros((1 << SLOT_BITS, (len(languages) + 63) // 64), np.uint64)
    if not languages:
        return LanguageFilter([], slots, np.empty(0))
    span = 1 << 20
    chances = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, int(span * docs_per_language / n) + 1)])
    sample = known.where(F.pmod(F.xxhash64("id"), F.lit(span)) < chances[F.col("lang")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = _letters()
        for batch in batches:
            held: dict[str, list[np.ndarray]] = {}
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                held.setdefault(lang, []).append(np.unique(_ngrams(text, letters)))
            for lang, found in held.items():
                hashes, docs = np.unique(np.concatenate(found), return_counts=True)
                yield pa.record_batch(
                    [pa.array([languages.index(lang)] * len(hashes), pa.int32()), pa.array(hashes.view(np.int64)), pa.array(docs.astype(np.int64))],
                    names=["lang", "ngram", "docs"],
                )

    grams = sample.select("text", "lang").mapInArrow(count, "lang int, ngram bigint, docs bigint")
    grams = grams.groupBy("ngram", "lang").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= MIN_DOCS)
    table = grams.toArrow()
    lang, docs = table["lang"].to_numpy(), table["docs"].to_numpy()
    hashes, at = np.unique(table["ngram"].to_numpy().view(np.uint64), return_inverse=True)
    sampled = np.array([min(docs_per_language, counts[x]) for x in languages])
    share = docs / sampled[lang]
    most = np.zeros(len(hashes))
    np.maximum.at(most, at, share)
    belongs = share >= MIN_SHARE * most[at]
    lang = lang[belongs]
    for place in _slots(hashes[at[belongs]]):
        np.bitwise_or.at(slots, (place, lang // 64), np.uint64(1) << (lang % 64).astype(np.uint64))
    filled = np.array([_held(slots, i) for i in range(len(languages))]) / len(slots)
    return LanguageFilter(languages, slots, filled**LOOKUPS)


def predict_languages(docs: DataFrame, model: LanguageFilter, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score): the score is the share of the text's n-grams that the language holds."""
    languages, slots, false_hits = model
    # The filter is shared by all tasks: 8 MB for every 64 languages.
    shared = docs.sparkSession.sparkContext.broadcast(slots)

    def judge(text: str | None, slots: np.ndarray, letters: np.ndarray) -> tuple[str, float]:
        hashes = _ngrams(text or "", letters)
        if not len(hashes) or not languages:
            return UNKNOWN, 0.0
        first, *more = _slots(hashes)
        masks = slots[first]
        for place in more:
            masks &= slots[place]
        hits = np.array([_held(masks, i) for i in range(len(languages))]) / len(hashes)
        true_hits = ((hits - false_hits) / (1 - false_hits)).clip(0, 1)
        best = int(true_hits.argmax())
        return languages[best], float(true_hits[best])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, letters = shared.value, _letters()
        for batch in batches:
            found = [judge(t.as_py(), slots, letters) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())], names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string")).mapInArrow(predict, "doc_id bigint, lang_pred string, score double")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; the others are marked as held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = predict_languages(docs, learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
