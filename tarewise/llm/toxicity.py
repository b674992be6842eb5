"""Toxicity scores from subword embeddings and a linear softmax.

A word is the mean of its own vector and those of its character n-grams, so a
misspelling never seen before shares most of them with the word it hides. A
passage of 32 words is the mean of its words, and a linear softmax turns that mean into a
probability. A document is as toxic as its worst passage, so a few bad words
count alike in short and long texts. Vectors and softmax are trained together,
first on passages drawn from each document, then on the one that is its worst so
far.

The model is fitted on a sample of labelled documents of bounded size per class,
on the driver; scoring reads every text whole. Null and empty texts get the score
of a passage without words, which is low. Repeated rows are judged alike. Without
labelled documents of both classes every score is 0, or 1 if all labels are toxic.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarewise.llm.ngrams import code_points, ngram_hashes

PASSAGE = 32
NGRAMS = (3, 4, 5)
BUCKET_BITS = 17
DIMENSIONS = 4
MIN_DOCS = 5
MAX_TOXIC = 1500
MAX_CLEAN = 3000
FIRST_PASSAGES = 3
ROUNDS = 8
STEPS = 10
_MARKS = ".,;:!?|\"()"
_CACHED_WORDS = 1_000_000
_WORDS_AT_ONCE = 50_000


class ToxicityModel(NamedTuple):
    """The two-class softmax as one weight for each subword bucket and a bias: the log-odds of a passage."""

    weights: np.ndarray
    bias: float


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word and of its character n-grams, and where each word's begin."""
    words = [w.strip(_MARKS) for w in words]
    sizes = np.fromiter((len(w) + 2 for w in words), np.int64, len(words))
    codes = code_points("".join([f"<{w}>" for w in words]))
    of_code = np.repeat(np.arange(len(words)), sizes)
    whole = np.fromiter((zlib.crc32(w.encode("utf-8", "surrogatepass")) for w in words), np.uint64, len(words)) * np.uint64(0x9E3779B97F4A7C15)
    hashes, owners = [whole], [np.arange(len(words))]
    for n in NGRAMS:
        found = ngram_hashes(codes, n)
        inside = of_code[: len(found)] == of_code[n - 1 :][: len(found)]
        hashes.append(found[inside])
        owners.append(of_code[: len(found)][inside])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    buckets = (np.concatenate(hashes) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
    return buckets[order], np.searchsorted(owner[order], np.arange(len(words)))


def passages(n_words: int) -> np.ndarray:
    """Where each passage of a text begins; the last ends with the text and may overlap the one before."""
    if n_words <= PASSAGE:
        return np.zeros(1, np.int64)
    return np.append(np.arange(0, n_words - PASSAGE, PASSAGE), n_words - PASSAGE)


def _words(text: str | None) -> list[str]:
    return (text or "").lower().split()


def fit(texts: list[str | None], toxic: np.ndarray, rounds: int = ROUNDS, steps: int = STEPS, seed: int = 7) -> ToxicityModel:
    """Train vectors and softmax on these texts (``toxic``: 0 or 1 for each)."""
    toxic = np.asarray(toxic, np.int64)
    size = 1 << BUCKET_BITS
    if len(set(toxic.tolist())) < 2:
        return ToxicityModel(np.zeros(size), 50.0 if toxic.any() else -50.0)
    # Clean texts without words teach the model that a short text is not toxic for want of words.
    blank = len(texts) // 10 + 1
    texts, toxic = [*texts, *[""] * blank], np.append(toxic, np.zeros(blank, np.int64))
    known: dict[str, int] = {}
    docs = [np.array([known.setdefault(w, len(known)) for w in _words(t)], np.int64) for t in texts]
    spelled = list(known)
    # In parts, to bound the memory that sorting takes.
    found = [subwords(spelled[at : at + _WORDS_AT_ONCE]) for at in range(0, len(spelled), _WORDS_AT_ONCE)] or [subwords([])]
    buckets = np.concatenate([b for b, _ in found])
    counts = np.concatenate([np.diff(at, append=len(b)) for b, at in found])
    begins = np.cumsum(counts) - counts
    # N-grams that few documents hold tell nothing about others; their vectors stay zero.
    holders = np.zeros(size)
    for words in docs:
        holders[np.unique(_spans(buckets, begins, counts, np.unique(words)))] += 1
    common = (holders >= MIN_DOCS)[:, None]
    # Every passage as a row of word numbers; the number after the last word stands for none.
    rows, owner = [], []
    for i, words in enumerate(docs):
        padded = np.append(words, np.full(max(0, PASSAGE - len(words)), len(known)))
        starts = passages(len(words))
        rows.append(padded[starts[:, None] + np.arange(PASSAGE)].astype(np.int32))
        owner.append(np.full(len(starts), i))
    rows, owner = np.concatenate(rows), np.concatenate(owner)
    n_passages = np.bincount(owner)

    vectors = np.zeros((size, DIMENSIONS), np.float32)
    rng = np.random.default_rng(seed)
    softmax = rng.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    seen = [0.0, 0.0, np.zeros(vectors.shape, np.float32)]
    steepest = 0.0
    truth = np.eye(2)[toxic]
    balance = (len(toxic) / (2 * np.bincount(toxic)))[toxic]

    def summed(values: np.ndarray, rows: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
        """Sums of ``values[rows]`` by ``at``, one column after the other to save memory."""
        return np.stack([np.bincount(at, values[rows, k], n) for k in range(DIMENSIONS)], 1)

    def train(chosen: np.ndarray, doc: np.ndarray, weight: np.ndarray, steps: int) -> None:
        """Gradient steps on these passages, each with its document's label."""
        nonlocal steepest, vectors, softmax, bias
        real = chosen < len(known)
        used, at = np.unique(chosen[real], return_inverse=True)
        passage = np.nonzero(real)[0]
        spans = counts[used]
        parts = _spans(buckets, begins, counts, used)
        part_word, part_begins = np.repeat(np.arange(len(used), dtype=np.int32), spans), np.cumsum(spans) - spans
        for _ in range(steps):
            words = np.add.reduceat(vectors[parts], part_begins) / spans[:, None]
            means = summed(words, at, passage, len(chosen)) / PASSAGE
            logits = means @ softmax + bias
            chance = np.exp(logits - logits.max(1, keepdims=True))
            error = (chance / chance.sum(1, keepdims=True) - truth[doc]) * (weight * balance[doc])[:, None] / len(docs)
            to_words = summed(error @ softmax.T / PASSAGE, passage, at, len(used)) / spans[:, None]
            to_vectors = (summed(to_words, part_word, parts, size) * common).astype(np.float32)
            for i, (values, gradient) in enumerate(((softmax, means.T @ error), (bias, error.sum(0)))):
                seen[i] += float(np.square(gradient).mean())
                values -= (0.1 * gradient / np.sqrt(seen[i] + 1e-12)).astype(np.float32)
            seen[2] += np.square(to_vectors)
            steepest = max(steepest, float(np.abs(to_vectors).max()))
            vectors -= to_vectors / (np.sqrt(seen[2]) + 0.1 * steepest + 1e-12)

    if len(known):
        last = np.cumsum(n_passages) - 1
        drawn = (last - (rng.random((FIRST_PASSAGES, len(docs))) * n_passages).astype(np.int64)).ravel()
        train(rows[drawn], owner[drawn], np.full(len(drawn), 1 / FIRST_PASSAGES), 2 * steps)
        for _ in range(rounds):
            weights = (vectors @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32)
            of_word = np.append(np.add.reduceat(weights[buckets], begins) / counts, 0).astype(np.float32)
            worst = np.lexsort((of_word[rows].sum(1), owner))[last]
            train(rows[worst], np.arange(len(docs)), np.ones(len(docs)), steps)
    return ToxicityModel(vectors @ (softmax[:, 1] - softmax[:, 0]) / PASSAGE, float(bias[1] - bias[0]))


def _spans(buckets: np.ndarray, begins: np.ndarray, counts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The buckets of these words, one word after the other."""
    spans = counts[words]
    places = np.arange(spans.sum())
    places += np.repeat(begins[words] - np.cumsum(spans) + spans, spans)
    return buckets[places]


class Scorer:
    """Scores texts with a fitted model; keeps the weight of each word it has met."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.known: dict[str, float] = {}

    def __call__(self, texts: list[str | None]) -> np.ndarray:
        words = [_words(t) for t in texts]
        if len(self.known) > _CACHED_WORDS:
            self.known.clear()
        new = list({w for ws in words for w in ws} - self.known.keys())
        if new:
            buckets, begins = subwords(new)
            means = np.add.reduceat(self.model.weights[buckets], begins) / np.diff(begins, append=len(buckets))
            self.known.update(zip(new, means.tolist(), strict=True))
        weight = self.known.__getitem__
        worst = np.empty(len(texts))
        for i, ws in enumerate(words):
            sums = np.concatenate(([0.0], np.cumsum(np.fromiter(map(weight, ws), np.float64, len(ws)))))
            at = passages(len(ws))
            worst[i] = (sums[np.minimum(at + PASSAGE, len(ws))] - sums[at]).max()
        return 1 / (1 + np.exp(-(worst + self.model.bias).clip(-50, 50)))


def learn_toxicity(docs: DataFrame, labels: DataFrame, max_toxic: int = MAX_TOXIC, max_clean: int = MAX_CLEAN, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Fit the model on at most ``max_toxic`` documents with the label 1 and ``max_clean`` with 0."""
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
    drawn = [known.where(F.col("toxic") == x).orderBy(F.xxhash64("id"), "id").limit(n) for x, n in ((0, max_clean), (1, max_toxic))]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    rows = sorted(texts.join(F.broadcast(drawn[0].union(drawn[1])), "id").select("id", "text", "toxic").collect(), key=lambda r: (r["id"], r["text"] or ""))
    return fit([r["text"] for r in rows], np.array([r["toxic"] for r in rows], np.int64))


def with_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score): the probability that each document is toxic."""
    # One weight for each subword bucket, a fixed 512 kB.
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                yield pa.record_batch([rows.column(0), pa.array(scorer(rows.column(1).to_pylist()))], names=["doc_id", "score"])

    return docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string")).mapInArrow(score, "doc_id bigint, score double")


def keep_civil(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5, text_col: str = "text") -> DataFrame:
    """The documents with a score below ``threshold``, with all their columns."""
    shared, at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text_col)

    def civil(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for batch in batches:
            scores = np.concatenate([scorer(batch.column(at).slice(i, 500).to_pylist()) for i in range(0, batch.num_rows, 500)] or [np.empty(0)])
            yield batch.filter(pa.array(scores < threshold))

    return docs.mapInArrow(civil, docs.schema)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labels; the others are marked as held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scores = with_toxicity(docs, learn_toxicity(docs, labels.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
