"""Quality rules for documents, applied as a short-circuit cascade.

A document is rejected by the first rule that it breaks; later rules are not
evaluated for it. Which rule comes first decides only how much work is done, so
the order is taken from a small sample: each rule's running time and the share
of documents it rejects are measured there, and rules are sorted by rejections
per second. The verdict is the same in any order.

All rules are SQL expressions over the text. Null and empty texts have no words
and break the word rule. Repeated rows are judged alike. A text of any length is
judged whole, in time that grows with its length times the logarithm.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from math import log2
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarewise.llm.expressions import let, words_of

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5
SAMPLE_ROWS = 500
SAMPLE_RUNS = 2
LEAST_SECONDS = 0.01


class Rule(NamedTuple):
    """A name and the condition, over (text, words), under which a document is rejected."""

    name: str
    rejects: Callable[[Column, Column], Column]


def word_chars(words: Column) -> Column:
    """Code points in all words."""
    return F.length(F.array_join(words, ""))


def symbols(text: Column) -> Column:
    """Characters that prose rarely holds."""
    return F.regexp_count(text, F.lit("[#*$%&|<>]"))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """Words inside windows of ``window`` words that occur twice or more, the first occurrence included."""

    def covered(hashes: Column) -> Column:
        # Equal windows are neighbours once sorted by hash; their positions, sorted again, give the words covered.
        pairs = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(pairs, lambda p: F.filter(p, lambda x, i: (x.h == F.get(p, i - 1).h) | F.coalesce(x.h == F.get(p, i + 1).h, F.lit(False))))
        starts = F.array_sort(F.transform(twice, lambda x: x.i))
        gaps = let(starts, lambda s: F.transform(s, lambda x, i: F.least(F.lit(window), F.get(s, i + 1) - x)))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def counted(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(words) - window)
        hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(window)]))
        repeated = let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))
        return F.when(F.size(words) < window, 0).otherwise(repeated)

    return let(words, counted)


BASE_RULES = (
    Rule("few_words", lambda text, words: F.size(words) < MIN_WORDS),
    Rule("repeats", lambda text, words: repeated_words(words) * 100 > F.size(words) * MAX_REPEATED_PERCENT),
)
RULES = (
    Rule("symbols", lambda text, words: symbols(text) * 20 > F.length(text)),
    Rule("capitals", lambda text, words: F.regexp_count(text, F.lit(r"\p{Lu}")) * 10 > word_chars(words) * 3),
    Rule("repeated_lines", lambda text, words: repeated_lines(text) * 2 > F.size(F.split(text, "\n"))),
    Rule("word_length", lambda text, words: ~word_chars(words).between(F.size(words) * 2, F.size(words) * 15)),
)


def rejected_by(text: Column, rules: Sequence[Rule]) -> Column:
    """The name of the first of ``rules`` that the text breaks, or null."""
    text = F.coalesce(text, F.lit(""))
    return let(words_of(text), lambda words: F.coalesce(*[F.when(r.rejects(text, words), F.lit(r.name)) for r in rules]))


def ordered_rules(docs: DataFrame, rules: Sequence[Rule], text_col: str = "text", sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """``rules`` by rejections per second on the first ``sample_rows`` documents, best first.

    A rule's own time is what it takes beyond a rule that does nothing, the shortest of
    several runs, to the nearest power of two, so that chance rarely changes the order.
    """
    sample = docs.select(F.col(text_col).cast("string").alias("text")).take(sample_rows)
    if not sample:
        return list(rules)
    rows = docs.sparkSession.createDataFrame(sample, "text string").coalesce(1)

    def tried(rule: Rule) -> tuple[int, float]:
        counted = rows.agg(F.count_if(rejected_by(F.col("text"), [rule]).isNotNull()))
        rejected, times = counted.first()[0], []  # compiles
        for _ in range(SAMPLE_RUNS):
            began = time.perf_counter()
            counted.first()
            times.append(time.perf_counter() - began)
        return rejected, min(times)

    idle = tried(Rule("none", lambda text, words: F.size(words) < 0))[1]
    worth: dict[str, float] = {}
    for rule in rules:
        rejected, seconds = tried(rule)
        worth[rule.name] = rejected / 2.0 ** round(log2(max(seconds - idle, LEAST_SECONDS)))
    return sorted(rules, key=lambda r: -worth[r.name])


def keep_good(docs: DataFrame, rules: Sequence[Rule] = BASE_RULES + RULES, text_col: str = "text") -> DataFrame:
    """The documents that break no rule, with all their columns."""
    return docs.where(rejected_by(F.col(text_col), ordered_rules(docs, rules, text_col)).isNull())


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    counts = let(
        words_of(text),
        lambda w: F.struct(
            F.size(w).cast("bigint").alias("n_words"),
            word_chars(w).cast("bigint").alias("word_chars"),
            symbols(text).cast("bigint").alias("n_symbols"),
            repeated_lines(text).cast("bigint").alias("n_dup_lines"),
            repeated_words(w).cast("bigint").alias("n_repeat_words"),
            F.coalesce(*[F.when(r.rejects(text, w), True) for r in ordered_rules(docs, RULES)], F.lit(False)).alias("rejected"),
        ),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT)
    return (
        docs.select("doc_id", counts.alias("counts"))
        .select("doc_id", "counts.*")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & ~F.col("rejected"))
        .drop("rejected")
    )
