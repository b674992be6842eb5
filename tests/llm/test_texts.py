"""Quality rules, fingerprints, languages, toxicity and near copies against plain Python over small rows."""

from __future__ import annotations

import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tarewise.llm.components import components
from tarewise.llm.expressions import words_of
from tarewise.llm.fingerprints import edited_paragraphs, fingerprint, likeness
from tarewise.llm.language import learn_languages, predict_languages
from tarewise.llm.quality import BASE_RULES, RULES, keep_good, ordered_rules, quality_report, repeated_words
from tarewise.llm.simhash import BLOCK, keep_first, near_duplicates, near_fingerprints, simhash
from tarewise.llm.toxicity import Scorer, fit, keep_civil, with_toxicity
from tests.llm.frames import ODD, no_documents, odd_documents


def _covered(words):
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    return len({i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)})


def test_repeated_words_equal_a_loop(spark):
    draw = random.Random(1)
    texts = [" ".join(draw.choice("abc") for _ in range(draw.randrange(60))) for _ in range(200)] + [t for _, t in ODD]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", repeated_words(words_of(F.col("text"))).alias("n"))
    for r in rows.collect():
        assert r["n"] == _covered(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or ""))


def test_quality_rules_keep_columns_and_give_one_verdict_in_any_order(spark):
    prose = "Plain sentences with a dozen different words in them should always pass this check."
    rows = [(1, prose), (2, prose.upper()), (3, prose.replace(" ", " ### ")), (4, "again and again so " * 9), *ODD]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, words string")
    kept = keep_good(docs)
    assert kept.columns == docs.columns
    assert [r["text"] for r in kept.collect()] == [prose]
    assert {r.name for r in ordered_rules(docs, BASE_RULES + RULES)} == {r.name for r in BASE_RULES + RULES}
    assert keep_good(docs.where("false")).count() == 0


def test_quality_counts_equal_a_loop(spark, scratch_dir):
    draw = random.Random(2)
    parts = ["one", "two ", " ", "\n", "\n", "#", "é|", "\x85", "\t", "日本 ", "a b c d e "]
    rows = dict(enumerate(["".join(draw.choice(parts) for _ in range(draw.randrange(50))) for _ in range(150)] + [t for _, t in ODD]))
    spark.createDataFrame(list(rows.items()), "doc_id bigint, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    found = quality_report(spark, scratch_dir).collect()
    assert len(found) == len(rows)
    for r in found:
        text = rows[r["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected = (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), _covered(words))
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == expected
        assert r["base_failed"] == (len(words) < 10 or 100 * _covered(words) > 20 * len(words))
        assert not (r["base_failed"] and r["kept"])


def test_fingerprints_find_equal_texts_and_edits(spark):
    text = "\n".join(f"Paragraph {i}, with its own words {i * 7}." for i in range(9))
    edited = text.replace("Paragraph 4", "Another beginning")
    pairs = [(text, text), (text, edited), (None, ""), ("", text), ("word " * 30_000, text)]
    rows = spark.createDataFrame(pairs, "a string, b string").select(fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b"))
    found = rows.select((F.col("a") == F.col("b")).alias("same"), likeness(F.col("a"), F.col("b")).alias("near"), edited_paragraphs(F.col("a"), F.col("b")).alias("at")).collect()
    assert [r["same"] for r in found] == [True, False, True, False, False]
    assert found[0]["near"] == found[2]["near"] == 1 and 0.7 < found[1]["near"] < 1 and found[3]["near"] == found[4]["near"] == 0
    assert found[0]["at"] == [] and found[1]["at"] == [4]


def test_short_texts_with_equal_checksums_have_different_fingerprints(spark):
    a, b = "a train likes this dog here", "this train knows each road today"
    assert crc32(a.encode()) == crc32(b.encode())
    found = spark.createDataFrame([(a, b)], "a string, b string").select(fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b"))
    row = found.select("a", "b", likeness(F.col("a"), F.col("b")).alias("likeness")).first()
    assert row["a"].split(":")[0] != row["b"].split(":")[0] and row["likeness"] == 0


def test_languages_are_told_apart_on_held_out_rows(spark):
    draw = random.Random(2)
    parts = {"aa": ["kolo", "mira", "tepu", "sani"], "bb": ["xörg", "wÿnd", "quaz", "blif"]}
    langs = [("aa", "bb")[i % 2] for i in range(160)]
    rows = [(i, " ".join(draw.choice(parts[x]) + draw.choice(parts[x]) for _ in range(20)), x) for i, x in enumerate(langs)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = learn_languages(docs.where("doc_id < 120"))
    found = predict_languages(docs.where("doc_id >= 120").withColumn("score", F.lit("x")), model).collect()
    assert len(found) == 40 and all(r["lang_pred"] == ("aa", "bb")[r["doc_id"] % 2] for r in found)
    odd = {(r["doc_id"], r["lang_pred"], r["score"]) for r in predict_languages(odd_documents(spark).where("doc_id < 4"), model).collect()}
    assert odd == {(i, "und", 0.0) for i in (1, 2, 3)}
    assert predict_languages(no_documents(spark), learn_languages(docs.where("false"))).count() == 0


def test_toxicity_is_learned_and_covers_misspellings(spark):
    draw = random.Random(4)
    syllables = ["ka", "lo", "mi", "ter", "su", "ven", "do", "pra"]

    def text(*bad):
        words = ["".join(draw.choices(syllables, k=3)) for _ in range(60)]
        for word in bad:
            words[draw.randrange(60)] = word
        return " ".join(words)

    # Made-up insults.
    texts = [text("grumblefoot", "zwackelhead") if i % 2 else text() for i in range(800)]
    model = fit(texts, np.arange(800) % 2)
    score = Scorer(model)
    clean = score([text() for _ in range(50)])
    known = score([text("grumblefoot", "zwackelhead") for _ in range(50)])
    misspelt = score([text("grumbelfoot", "zwackelheads") for _ in range(50)])
    assert (clean < 0.5).mean() > 0.9 and (known >= 0.5).mean() > 0.9
    assert (misspelt[:, None] > clean).mean() > 0.95
    docs = odd_documents(spark)
    assert with_toxicity(docs, model).count() == len(ODD)
    kept = keep_civil(docs, model)
    assert kept.columns == docs.columns and kept.where("doc_id <= 3").count() == 3
    assert keep_civil(no_documents(spark), model).count() == 0
    assert Scorer(fit([], np.array([])))(["x", None]).max() < 0.5


def test_more_than_64_languages_are_told_apart(spark):
    # Made-up languages of one word each.
    words = {f"l{i:02}": f"{chr(97 + i % 26) * 3}{chr(97 + i // 26) * 3}" for i in range(70)}
    docs = spark.createDataFrame([(i, f"{word} {word}", lang) for lang, word in words.items() for i in range(4)], "doc_id bigint, text string, lang string")
    found = predict_languages(docs.select(F.crc32("lang").alias("doc_id"), "text"), learn_languages(docs)).distinct().collect()
    assert {r["doc_id"]: r["lang_pred"] for r in found} == {crc32(lang.encode()): lang for lang in words}


def test_emoji_are_no_letters(spark):
    docs = spark.createDataFrame([(i, "some words", "en") for i in range(4)], "doc_id bigint, text string, lang string")
    found = predict_languages(spark.createDataFrame([(1, "🙂🙂🙂 🚚"), (2, "some 🙂 words")], "doc_id bigint, text string"), learn_languages(docs)).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in found} == {1: "und", 2: "en"}


def test_simhash_equals_a_count_bit_by_bit():
    draw = random.Random(8)
    texts = [" ".join(draw.choice(["Ab", "c", "É", "d\te", "日本"]) for _ in range(draw.randrange(40))) for _ in range(60)] + [t for _, t in ODD if len(t or "") < 1000]
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        shingles = [words[i : i + 3] for i in range(len(words) - 2)] or [words] * bool(words)
        hashes = [xxhash.xxh64(" ".join(s).encode(), seed=42).intdigest() for s in shingles]
        expected = sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))
        assert simhash(text) & (1 << 64) - 1 == expected


@pytest.mark.parametrize("block", [BLOCK, 1, 3])
def test_near_fingerprints_join_the_same_groups_as_all_pairs(spark, block):
    draw = random.Random(6)
    bits = [draw.getrandbits(64) for _ in range(150)]
    bits += [b ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) for b in bits[:100] for _ in range(4)] + [0, 1, (1 << 64) - 1]
    # Many fingerprints of one tile.
    bits += [(1 << i) | (0xFF << 8) | (1 << 16 + k) for i in range(8) for k in range(8)]
    signed = sorted({b - (1 << 64) if b >> 63 else b for b in bits})
    links = near_fingerprints(spark.createDataFrame([(b,) for b in signed], "bits bigint"), block=block)
    found = {r["node"]: r["root"] for r in components(links).collect()}
    root = {b: b for b in signed}

    def top(b):
        while root[b] != b:
            b = root[b]
        return b

    for i, a in enumerate(signed):
        for b in signed[:i]:
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2:
                x, y = sorted((top(a), top(b)))
                root[y] = x
    assert all(found.get(b, b) == top(b) for b in signed)


def test_near_duplicates_of_odd_rows(spark):
    docs = odd_documents(spark)
    found = {(r["doc_id"], r["component_id"]) for r in near_duplicates(docs).collect()}
    assert {(1, 1), (2, 1), (3, 1), (6, 6), (7, 6), (4, 4)} <= found
    assert simhash(None) == simhash(" \n") == 0 and simhash("A b C") == simhash("a B c") != simhash("É b c")
    kept = keep_first(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 4, 5, 6, 8, 9]
    assert keep_first(no_documents(spark)).count() == 0


def test_different_texts_with_one_id_are_told_apart(spark):
    one, other = "a text of its own that two rows hold", "quite another text under the id of a copy"
    rows = [(1, one), (6, one), (6, other), (6, other), (7, one), (8, "third text"), (8, "third text")]
    kept = keep_first(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(tuple(r) for r in kept) == [(1, one), (6, other), (8, "third text")]
