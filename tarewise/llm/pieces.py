"""SentencePiece encoding and decoding by suffix-array matching.

A BPE vocabulary cuts every word on its own, so a batch's new words are joined to
one text and indexed by a suffix array. Binary search gives, for each piece of the
vocabulary, the range of suffixes that begin with it, and so all its occurrences.
Sorted by position these are the edges of a graph over the text. Relaxing them from
left to right finds for every prefix of a word the last piece of its encoding: the
one edge whose piece could follow the piece before it, which is so when no merge
across their border would have come before the merges that built them.

The ids are those of ``SentencePieceProcessor.encode``. Characters outside the
vocabulary are written as bytes, so decoding gives the text back exactly. Null and
empty texts have no ids. Texts are read whole, repeated rows encoded alike, and an
empty table gives an empty result.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_MODEL = "piece_bpe_32k.model"
BLANK = "▁"
_BORDER = "\0"
_TEXTS_AT_ONCE = 5_000
_CHARS_AT_ONCE = 1_000_000
_CACHED_WORDS = 400_000
_CACHED_PAIRS = 800_000


def model_path(path: str | None = None) -> str:
    """``path``, or the default model in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


def suffix_array(codes: np.ndarray, depth: int) -> np.ndarray:
    """The positions of ``codes`` in order of the ``depth`` codes that begin there."""
    rank = np.unique(codes, return_inverse=True)[1].astype(np.int64) + 1
    known = 1
    while True:
        # As many ranks side by side as a number holds.
        bits = int(rank.max()).bit_length()
        beside = min(63 // bits, -(-depth // known))
        key = np.zeros(len(rank), np.int64)
        for k in range(beside):
            key <<= bits
            key[: max(0, len(rank) - k * known)] += rank[k * known :]
        known *= beside
        if known >= depth:
            return np.argsort(key, kind="stable")
        rank = np.unique(key, return_inverse=True)[1].astype(np.int64) + 1


class Vocabulary:
    """The pieces of a SentencePiece BPE model and how they are merged."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.ids = {model.id_to_piece(i): i for i in plain}
        self.texts = {i: p for p, i in self.ids.items()}
        if any(BLANK in p.lstrip(BLANK) for p in self.ids):
            raise ValueError("the vocabulary has pieces that span words")
        self.ranks = {i: -model.get_score(i) for i in plain}
        self.bytes_ = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.depth = max(map(len, self.ids))
        self.table = np.zeros((len(plain), self.depth), np.int32)
        for row, i in enumerate(plain):
            self.table[row, : len(self.texts[i])] = [ord(c) for c in self.texts[i]]
        self.lengths = (self.table > 0).sum(1)
        self.plain = np.array(plain)
        self.edges_of: dict[int, tuple[list, list]] = {}
        self.follows: dict[int, bool] = {}

    def _growth(self, piece: int) -> tuple[list, list]:
        """How the first and the last symbol of a piece grow while it is merged: (text, when it is merged on)."""
        if piece in self.edges_of:
            return self.edges_of[piece]
        symbols, first, last, now = list(self.texts[piece]), [], [], -inf
        while len(symbols) > 1:
            merges = [(self.ranks[i], k) for k in range(len(symbols) - 1) if (i := self.ids.get(symbols[k] + symbols[k + 1])) is not None]
            if not merges:
                break
            rank, k = min(merges)
            now = max(now, rank)
            if k == 0:
                first.append((symbols[0], now))
            if k == len(symbols) - 2:
                last.append((symbols[-1], now))
            symbols[k : k + 2] = [symbols[k] + symbols[k + 1]]
        found = self.edges_of[piece] = ([*first, (symbols[0], inf)], [*last, (symbols[-1], inf)])
        return found

    def can_follow(self, pair: int) -> bool:
        """Whether encoding two pieces' joined text gives these two pieces; ``pair`` holds their ids in 32 bits each."""
        known = self.follows.get(pair)
        if known is not None:
            return known
        ends, begins = self._growth(pair >> 32)[1], self._growth(pair & 0xFFFFFFFF)[0]
        i = j = 0
        result = True
        while True:
            (x, x_until), (y, y_until) = ends[i], begins[j]
            across = self.ids.get(x + y)
            # Of equal merges the leftmost comes first.
            if across is not None and self.ranks[across] < x_until and self.ranks[across] <= y_until:
                result = False
                break
            if x_until == y_until == inf:
                break
            if x_until <= y_until:
                i += 1
            else:
                j += 1
        if len(self.follows) >= _CACHED_PAIRS:
            self.follows.clear()
        self.follows[pair] = result
        return result

    def occurrences(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, end, piece) of every piece in the text, in order of their ends."""
        order = suffix_array(codes, self.depth)
        padded = np.append(codes, np.zeros(self.depth, codes.dtype)).astype(np.int32)
        places = np.arange(self.depth)

        def search(rows: np.ndarray, low: np.ndarray, after: bool) -> np.ndarray:
            table, inside = self.table[rows], places < self.lengths[rows, None]
            low, high, each = low.copy(), np.full(len(rows), len(order)), np.arange(len(rows))
            while (low < high).any():
                middle = np.minimum((low + high) // 2, len(order) - 1)
                differ = np.where(inside, padded[order[middle][:, None] + places] - table, 0)
                sign = differ[each, (differ != 0).argmax(1)]
                right = (sign <= 0 if after else sign < 0) & (low < high)
                low, high = np.where(right, middle + 1, low), np.where(right | (low >= high), high, middle)
            return low

        rows = np.arange(len(self.table))
        first = search(rows, np.zeros(len(rows), np.int64), False)
        # Most pieces don't occur: the suffix found begins with something else.
        begun = padded[order[np.minimum(first, len(order) - 1)][:, None] + places]
        occur = np.flatnonzero(((begun == self.table) | (places >= self.lengths[:, None])).all(1))
        end = first.copy()
        end[occur] = search(occur, first[occur], True)
        counts = end - first
        hits = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        starts, row = order[hits], np.repeat(rows, counts)
        ends = starts + self.lengths[row]
        by_end = np.lexsort((starts, ends))
        return starts[by_end], ends[by_end], self.plain[row[by_end]]

    def can_follow_all(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """:meth:`can_follow` for pairs of pieces; each different pair is looked up once."""
        pairs, at = np.unique(left.astype(np.int64) << 32 | right, return_inverse=True)
        return np.fromiter(map(self.can_follow, pairs.tolist()), bool, len(pairs))[at]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word as little-endian 32-bit integers."""
        text = _BORDER.join(words) + _BORDER
        starts, ends, pieces = self.occurrences(np.frombuffer(text.encode("utf-32-le"), "<u4"))
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        begins = np.cumsum(sizes) - sizes
        # For each place: the last piece of the prefix that ends there (-1 at a word's start and after bytes) and where it begins.
        last, back = np.full(len(text), -1, np.int32), np.arange(-1, len(text) - 1, dtype=np.int32)
        # All words at once, prefix by prefix.
        length = ends - np.repeat(begins, sizes)[ends]
        order = np.argsort(length, kind="stable")
        for edges in np.split(order, np.flatnonzero(np.diff(length[order])) + 1):
            before = last[starts[edges]]
            fits = before < 0
            others = np.flatnonzero(~fits)
            fits[others] = self.can_follow_all(before[others], pieces[edges[others]])
            # Of several edges to one place the first, and so the longest, counts: it is written last.
            chosen = edges[fits][::-1]
            last[ends[chosen]], back[ends[chosen]] = pieces[chosen], starts[chosen]
        found, last, back = [], last.tolist(), back.tolist()
        for word, begin in zip(words, begins.tolist(), strict=True):
            ids: list[int] = []
            at = begin + len(word)
            while at > begin:
                piece = last[at]
                ids += [piece] if piece >= 0 else [self.bytes_[b] for b in reversed(text[at - 1].encode())]
                at = back[at]
            ids.reverse()
            found.append(array("I", ids).tobytes())
        return found


class _Numbers(dict):
    """Numbers new words in the order in which they come."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class PieceEncoder:
    """Encodes texts; keeps the ids of words it has met."""

    def __init__(self, path: str):
        self.vocabulary = Vocabulary(path)
        self.words = re.compile(f"{BLANK}+[^{BLANK}{_BORDER}]*|[^{BLANK}{_BORDER}]+|{_BORDER}").findall
        self._forget()

    def _forget(self) -> None:
        self.numbers, self.ids = _Numbers({_BORDER: 0}), [array("I", [self.vocabulary.bytes_[0]]).tobytes()]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text. All words that are new to it are looked up together."""
        if len(self.ids) > _CACHED_WORDS:
            self._forget()
        number = self.numbers.__getitem__
        cut = [array("I", map(number, self.words((BLANK + t).replace(" ", BLANK)))) if t else () for t in texts]
        new, size = [], 0
        for word in list(islice(self.numbers, len(self.ids), None)):
            new.append(word)
            size += len(word) + 1
            if size > _CHARS_AT_ONCE:
                self.ids += self.vocabulary.encode_words(new)
                new, size = [], 0
        if new:
            self.ids += self.vocabulary.encode_words(new)
        return [b"".join(map(self.ids.__getitem__, numbers)) for numbers in cut]


@lru_cache(1)
def shared_encoder(path: str) -> PieceEncoder:
    """The encoder of this worker, which later tasks go on with."""
    return PieceEncoder(path)


@lru_cache(1)
def written_pieces(path: str) -> dict[int, bytes]:
    """The bytes that each id of a model stands for."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    texts = {i: model.id_to_piece(i) for i in range(model.get_piece_size())}
    return {i: bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace(BLANK, " ").encode() for i, p in texts.items()}


def decode(ids: bytes, written: dict[int, bytes]) -> str:
    return b"".join(map(written.__getitem__, array("I", ids))).decode("utf-8", "replace")[1:]


def encode_pieces(docs: DataFrame, model: str | None = None, id_col: str = "doc_id", text_col: str = "text", with_text: bool = False) -> DataFrame:
    """(doc_id, ids): the ids of every text as little-endian unsigned 32-bit integers; ``with_text`` adds what they decode to."""
    path = model_path(model)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, written = shared_encoder(path), written_pieces(path)
        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                rows = batch.slice(at, _TEXTS_AT_ONCE)
                ids = encoder.encode(rows.column(1).to_pylist())
                columns = {"doc_id": rows.column(0), "ids": pa.array(ids, pa.binary())}
                if with_text:
                    columns["text"] = pa.array((decode(x, written) for x in ids), pa.string())
                yield pa.record_batch(columns)

    rows = docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string"))
    return rows.mapInArrow(encoded, "doc_id bigint, ids binary" + ", text string" * with_text)


def decode_pieces(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """(doc_id, ids, text) of rows from :func:`encode_pieces`."""
    path = model_path(model)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written = written_pieces(path)
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                rows = batch.slice(at, 2000)
                texts = pa.array([decode(ids.as_py(), written) for ids in rows.column(1)], pa.string())
                yield pa.record_batch([rows.column(0), rows.column(1), texts], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decoded, "doc_id bigint, ids binary, text string")


def piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again: its number of pieces and the checksums of its ids and of the decoded text."""
    decoded = encode_pieces(spark.read.parquet(f"{data_dir}/documents.parquet"), with_text=True)
    return decoded.select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).alias("n_pieces"),
        F.crc32("ids").alias("ids_crc32"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
