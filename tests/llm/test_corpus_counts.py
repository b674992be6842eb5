"""Shared lines, source divergence and collocations against plain loops over small rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tarewise.llm import divergence
from tarewise.llm.divergence import pair_prices, source_divergence
from tarewise.llm.lines import drop_common_lines
from tarewise.llm.phrases import collocations, frequent_phrases, phrase_print
from tests.llm.frames import ODD, no_documents, odd_documents

BLANKS = " \t\n\x0b\x0c\r"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


# --- lines -----------------------------------------------------------------------------


def _without_common_lines(rows, min_documents=5):
    """{(doc_id, text): (remaining text, lines, dropped lines)}"""

    def key(line):
        line = line.strip(BLANKS).translate(LOWER)
        return line if len(line) >= 40 else None

    holders = defaultdict(list)
    for doc, text in rows:
        for k in {key(line) for line in (text or "").split("\n")} - {None}:
            holders[k].append(doc)
    found = {}
    for doc, text in rows:
        lines, kept = (text or "").split("\n"), []
        for line in lines:
            held = holders.get(key(line), [])
            last = max((d for d in held if d is not None), default=None)
            if len(held) < min_documents or doc is None or doc == last:
                kept.append(line)
        found[doc, text] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return found


def _kept(spark, rows, **options):
    docs = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id bigint, text string, n_lines string")
    return sorted(((r["doc_id"] or -1, r["text"], r["n_lines"], r["n_dropped"]) for r in drop_common_lines(docs, **options).collect()))


@pytest.mark.parametrize("batches", [1, 2, 5])
def test_common_lines_stay_in_the_last_document_only(spark, batches):
    draw = random.Random(8)
    lines = [f"Line {i} is long enough to be compared, Straße {i}" for i in range(12)] + ["short", "", "é" * 39, "é" * 40]
    rows = [(i, "\n".join(draw.choice(("", " \t")) + draw.choice((str, str.upper))(draw.choice(lines)) for _ in range(draw.randrange(7)))) for i in range(60)]
    rows += ODD + [(6, f"{lines[0]}\n{lines[0]}"), (None, lines[0]), (100, None)]
    expected = _without_common_lines(rows)
    assert sum(n for _, _, n in expected.values()) > 20
    assert _kept(spark, rows, batches=batches) == sorted((d or -1, *expected[d, t]) for d, t in rows)


def test_lines_of_no_documents(spark):
    assert drop_common_lines(no_documents(spark)).count() == 0
    assert drop_common_lines(odd_documents(spark)).count() == len(ODD)


# --- divergence ------------------------------------------------------------------------------


def _divergence(rows, min_documents, top):
    held, counts, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = [t.translate(LOWER) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        held[lang].update(set(terms))
        counts[lang, source].update(terms)
        counts[lang, None].update(terms)
        groups.add((lang, source))
    found = set()
    for lang in {lang for lang, _ in groups}:
        terms = [t for t, n in held[lang].items() if n >= min_documents]
        sources, shares = sorted(s for x, s in groups if x == lang), {}
        for s in [*sources, None]:
            total = sum(counts[lang, s][t] for t in terms)
            shares[s] = [1 + 10**9 * (counts[lang, s][t] + 2) // (total + 2 * len(terms)) for t in terms]

        def ranked(source, part, values, upto=None):
            order = sorted((-v, item.encode()) for item, v in values)[:upto]
            found.update((lang, source, part, item.decode(), -v, i) for i, (v, item) in enumerate(order, 1))

        for s in sources:
            price = [(p - q) ** 2 // (p + q) for p, q in zip(shares[s], shares[None], strict=True)]
            ranked(s, "pair", [(o, sum((p - q) ** 2 // (p + q) for p, q in zip(shares[s], shares[o], strict=True))) for o in sources if o != s])
            marks = zip(terms, price, shares[s], shares[None], strict=True)
            ranked(s, "term", [(t, v) for t, v, p, q in marks if counts[lang, s][t] and p > q], top)
    return found


def test_divergence_equals_a_loop(spark, monkeypatch):
    # Small blocks, so that terms and sources spread over several.
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 7)
    monkeypatch.setattr(divergence, "BLOCK_SOURCES", 4)
    draw = random.Random(9)
    terms = [f"{a}{b}" for a in ("Ka", "lo", "mÉ", "日") for b in "abcdefgh"]
    rows = [(" ".join(draw.choices(terms[draw.randrange(20):], k=draw.randrange(30))), draw.choice(["x", "y"]), f"s{draw.randrange(11)}") for _ in range(400)]
    rows += [("rare", "x", "alone"), (None, None, None), ("one", "z", None), ("two 2 two", "z", "s1"), ("", "x", "s1")] * 2
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, rank int")
    found = source_divergence(docs, min_documents=4, top_terms=3).collect()
    assert {tuple(r) for r in found} == _divergence(rows, 4, 3)
    assert len(found) == len(set(found))
    assert source_divergence(docs.where("false")).count() == 0


def test_prices_of_a_sparse_matrix():
    draw = np.random.default_rng(1)
    used = draw.random((37, 300)) < 0.02
    absent = draw.integers(1, 50, 37)
    shares = np.where(used, draw.integers(50, 10**9, used.shape), absent[:, None])
    found = pair_prices(shares, used, absent)
    for a in range(37):
        for b in range(a, 37):
            extra = (absent[a] - absent[b]) ** 2 // (absent[a] + absent[b])
            assert found[a, b] == ((shares[a] - shares[b]) ** 2 // (shares[a] + shares[b]) - extra).sum()


# --- phrases -------------------------------------------------------------------------------------


def _collocations(rows, min_count, top):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    found = set()
    for lang, count in counts.items():
        candidates = {p: a for p, a in count.items() if len(p) > 1 and a >= min_count}
        scored = []
        for phrase, a in candidates.items():
            around = [b for p, b in candidates.items() if len(p) > len(phrase) and phrase in (p[:2], p[1:])]
            if not any(100 * b >= 50 * a for b in around):
                cuts = [(count[phrase[:k]], count[phrase[k:]]) for k in range(1, len(phrase))]
                score, k = min((10**6 * a * a // (left * right), k) for k, (left, right) in enumerate(cuts))
                scored.append((-score, -a, " ".join(phrase).encode(), cuts[k]))
        for rank, (score, a, phrase, (left, right)) in enumerate(sorted(scored)[:top], 1):
            found.add((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return found


@pytest.mark.parametrize("bits", [64, 12, 5])
def test_collocations_equal_a_loop(spark, bits):
    """Also with fingerprints so narrow that different phrases share them."""
    draw = random.Random(10)
    words = ["a", "B", "straße", "É", "日本", "of", "the", "x-y", "\0", "\x85"]
    rows = [("".join(draw.choice(words) + draw.choice([" ", " ", "  ", "\t", ". ", "\n"]) for _ in range(draw.randrange(40))), draw.choice(["en", "de", None])) for _ in range(150)]
    rows += [("new york city is new york city", "en")] * 7 + [(None, "en"), ("", None), ("lone", "fr")] + [(t, "odd") for _, t in ODD]
    docs = spark.createDataFrame([(i % 50 or None, t, lang, 1) for i, (t, lang) in enumerate(rows)], "doc_id bigint, text string, lang string, size int")
    found = collocations(frequent_phrases(docs, min_count=6, bits=bits), top=40).collect()
    assert {tuple(r) for r in found} == _collocations(rows, 6, 40)
    assert len(found) == len(set(found))


def test_phrases_of_no_documents(spark):
    docs = no_documents(spark).selectExpr("*", "'en' AS lang")
    assert collocations(frequent_phrases(docs)).count() == 0
    assert phrase_print([b"a", b"b"], "en") != phrase_print([b"b", b"a"], "en") != phrase_print([b"b", b"a"], "de")
