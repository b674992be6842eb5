"""Token ids equal those of the tokenizer libraries, and packed and stored ids can be put together again."""

from __future__ import annotations

import glob
import os
import random
import zlib
from array import array

import pyarrow.parquet as pq
import pytest

from tarewise.llm import encoding
from tarewise.llm.encoding import TextEncoder, vocabulary_path
from tarewise.llm.packing import TIERS, fill_windows, pack_documents
from tarewise.llm.pieces import PieceEncoder, decode, decode_pieces, encode_pieces, model_path, written_pieces
from tarewise.llm.token_files import read_token_files, with_checksums, write_token_files
from tests.llm.frames import ODD, no_documents, odd_documents

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")


def _ids(text):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(vocabulary_path()).encode(text or "", add_special_tokens=False).ids


def _random_texts(n):
    draw = random.Random(3)
    return ["".join(draw.choice("aabcdeè thing\n.,'s12É日  ") for _ in range(draw.randrange(80))) for _ in range(n)]


def test_word_ids_equal_the_library():
    texts = [t for _, t in ODD] + _random_texts(300)
    assert [array("I", x).tolist() for x in TextEncoder(vocabulary_path())(texts)] == [_ids(t) for t in texts]


def test_word_ids_stay_the_same_while_the_cache_is_trimmed(monkeypatch):
    monkeypatch.setattr(encoding, "_CACHED_CHUNKS", 20)
    encode, texts = TextEncoder(vocabulary_path()), [t for _, t in ODD] + _random_texts(300)
    assert [array("I", encode([t])[0]).tolist() for t in texts + texts] == [_ids(t) for t in texts + texts]


def test_other_vocabularies_are_encoded_whole():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = _random_texts(50)
    expected = [Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids for t in texts]
    assert [array("I", x).tolist() for x in TextEncoder(path)(texts)] == expected


def test_pieces_equal_the_library_and_decode_to_the_text():
    from sentencepiece import SentencePieceProcessor

    encoder = PieceEncoder(model_path())
    texts = [t or "" for _, t in ODD] + _random_texts(500) + ["aaaa aaaaaaa", "  a  b   c", "\0x"]
    found = encoder.encode(texts)
    assert [array("I", x).tolist() for x in found] == SentencePieceProcessor(model_file=model_path()).encode(texts)
    assert [decode(x, written_pieces(model_path())) for x in found] == texts


def test_pieces_of_odd_rows(spark):
    rows = decode_pieces(encode_pieces(odd_documents(spark))).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in rows) == sorted((i or 0, t or "") for i, t in ODD)
    assert encode_pieces(no_documents(spark)).count() == 0


def test_windows_are_full_and_hold_every_id_once():
    draw = random.Random(5)
    lengths = [draw.choice([1, 3, 500, 700, 4096, 5000, 20_000]) for _ in range(200)]
    windows, left = fill_windows(lengths, TIERS, last=True)
    assert not left
    sizes = [sum(n for n, _, _ in window) for _, window in windows]
    assert all(size == tier for size, (tier, _) in zip(sizes, windows, strict=True))
    assert sum(size not in TIERS for size in sizes) <= 1
    held = sorted((doc, at + i) for _, window in windows for n, doc, at in window for i in range(n))
    assert held == [(doc, i) for doc, n in enumerate(lengths) for i in range(n)]


def test_packed_pieces_give_the_documents_back(spark):
    rows = pack_documents(odd_documents(spark).where("doc_id IS NOT NULL AND doc_id != 6")).collect()
    documents, sequences = {}, {}
    for r in rows:
        assert len(r["ids"]) == 4 * r["length"]
        documents.setdefault(r["doc_id"], []).append((r["start"], r["ids"]))
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for doc, text in ((i, t) for i, t in ODD if i not in (None, 6)):
        assert array("I", b"".join(ids for _, ids in sorted(documents[doc]))).tolist() == [*_ids(text), 2]
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 4096
    assert pack_documents(no_documents(spark)).count() == 0


def test_token_files_allow_selective_reads(spark, scratch_dir):
    rows = [(i, f"word{i % 50} " * 40) for i in range(5000)]
    write_token_files(spark.createDataFrame(rows, "doc_id bigint, text string"), f"{scratch_dir}/selective")
    for file in glob.glob(f"{scratch_dir}/selective/*.parquet"):
        footer = pq.ParquetFile(file).metadata
        for group in range(footer.num_row_groups):
            columns = {c.path_in_schema.split(".")[0]: c for c in map(footer.row_group(group).column, range(footer.num_columns))}
            assert all(c.has_column_index and c.has_offset_index for c in columns.values())
            assert "RLE_DICTIONARY" in columns["tokens"].encodings
            for name in ("doc_id", "part_start", "n_tokens"):
                assert "DELTA_BINARY_PACKED" in columns[name].encodings
            assert columns["doc_id"].statistics.has_min_max
    ids = read_token_files(spark, f"{scratch_dir}/selective").where("doc_id BETWEEN 100 AND 102")
    assert sorted(r["doc_id"] for r in ids.collect()) == [100, 101, 102]


def test_token_files_hold_all_ids_in_order(spark, scratch_dir):
    write_token_files(odd_documents(spark), f"{scratch_dir}/tokens")
    rows = with_checksums(read_token_files(spark, f"{scratch_dir}/tokens")).orderBy("start").collect()
    start = 0
    for r, (doc, text) in zip(rows, sorted(ODD, key=lambda x: (x[0] or 0, x[1] or "")), strict=True):
        ids = [*_ids(text), 1]
        assert (r["doc_id"], r["start"], r["n_tokens"], r["ids_crc32"]) == (doc, start, len(ids), zlib.crc32(array("I", ids).tobytes()))
        start += len(ids)
    write_token_files(no_documents(spark), f"{scratch_dir}/none")
    assert read_token_files(spark, f"{scratch_dir}/none").count() == 0
