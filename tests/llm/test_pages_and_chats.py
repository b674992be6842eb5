"""Main texts of pages, and conversations read back from their formatted text."""

from __future__ import annotations

import itertools
import time
from hashlib import sha256

import pytest

from tarewise.llm.chat import CHAT, compile_template, escape, format_conversations, read_back, read_turns, unescape
from tarewise.llm.pages import common_lines, extract_texts, lines_of


def test_marked_articles_lose_everything_else(spark):
    page = (
        "<html><head><title>T</title><style>p{}</style><script>var a='</p>';</script></head><body><header>Site</header><nav><a>Menu</a></nav>"
        "<div class='cookie-notice'>Accept</div><article class=post><h1>Head&amp;line</h1><p><b>First   part<br><p>Second &lt;b&gt; &eacute;</p>"
        "<aside>More</aside><form>Mail <input></form><div class=\"ad\">Buy</div><ul><li>x<li>y</ul><div id=comments>Reader</div></article>"
        "<footer>&copy; me</footer></body></html>"
    )
    rows = [(1, "http://a/b", page), (2, None, None), (3, "no url", ""), (1, "http://a/b", page), (4, "http://a/c", "<article>cut off <b")]
    found = extract_texts(spark.createDataFrame([(*r, "x") for r in rows], "page_id bigint, url string, html string, text string")).collect()
    expected = "Head&line First part Second <b> é x y"
    assert sorted((r["page_id"], r["text"]) for r in found) == [(1, expected), (1, expected), (2, ""), (3, ""), (4, "cut off <b")]


def article_text(page):
    return " ".join(text for inside, text in lines_of(page) if inside)


@pytest.mark.parametrize("name", ["content-area no-sidebar", "site-main has-sidebar", "elementor-widget", "layout sidebar", "widget"])
def test_parts_that_hold_the_article_are_kept(name):
    comments = "<div id=comments><article>Reader</article></div>"
    for tag in ("main", "article"):
        assert article_text(f"<div class='{name}'><{tag}>Text</{tag}></div>") == "Text"
        assert article_text(f"<{tag} class='{name}'>Text</{tag}>") == "Text"
    assert article_text(f"<form id=page><div class='{name}'><article>Text<div class='{name}-x'>More</div></article>{comments}</div></form>") == "Text More"
    assert article_text(f"<main><article>Text</article>{comments}</main>") == "Text"


@pytest.mark.parametrize(
    "piece", ["<a b ", "<a b='", "<a b=\"'", "<p class=\"x>", "<div>", "<nav>", "<nav><article>", "</x><div>", "<script", "<script>", "<!-- ", "<!", "<nav><main></main>", "< <"]
)
def test_long_broken_pages_are_read_in_seconds(piece):
    began = time.process_time()
    lines_of("<article>Text</article>" + piece * (1_000_000 // len(piece)))
    lines_of(piece * (500_000 // len(piece)) + "</y>" * 100_000 + "<article>Text</article>\"")
    assert time.process_time() - began < 30


def test_a_quote_that_is_never_closed_costs_no_text():
    assert lines_of("<article><p class=\"a>One</p><p>Two</p></article>") == [(True, "One"), (True, "Two")]


def test_figures_and_formulas_keep_their_text():
    table = "<figure class='wp-block-table'><table><tr><td>1<td>2</table><figcaption>Sizes</figcaption></figure>"
    formula = "<p>Where <math><mi>x</mi><mo>=</mo><mfrac><mn>1</mn><mn>2</mn></mfrac></math> holds</p>"
    assert [text for _, text in lines_of(f"<article>{table}{formula}</article>")] == ["1", "2", "Sizes", "Where x = 1 2 holds"]


def test_unmarked_pages_lose_the_lines_their_neighbours_share(spark):
    rows = [(i, f"http://{host}/p/{i}", f"<div>Menu of {host}</div><p>Own text {host} {i}.</p><div>All rights</div>") for i in range(5) for host in ("a", "b")]
    rows = [(k, url, html) for k, (_, url, html) in enumerate(rows)] + [(99, "http://alone/x", "<p>One</p><p>Two</p>")]
    found = {r["url"]: r["text"] for r in extract_texts(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert found.pop("http://alone/x") == "One Two"
    assert all(text == f"Own text {url[7]} {url[-1]}." for url, text in found.items()) and len(found) == 10


def test_copies_of_unmarked_pages_keep_their_text(spark):
    urls = ["http://a/p/1", "http://a/p/1?utm_source=x", "http://a/print/1", "http://a/p/2", "http://a/p/2", "http://b/1", "http://b/2"]
    rows = [(k, url, f"<div>Menu</div><p>Own text {1 if k < 3 else 2}.</p>") for k, url in enumerate(urls)]
    found = {r["page_id"]: r["text"] for r in extract_texts(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert found == {k: "Own text 1." if k < 3 else "Own text 2." if k < 5 else "Menu Own text 2." for k in range(7)}


def test_article_tags_outside_the_markup_mark_no_article(spark):
    tags = ["<!-- <article> -->", "<script>t = '<main >x</main>'</script>", "<article></article>", ""]
    rows = [(k, f"http://a/{k}", f"{tag}<div>Menu</div><p>Own text {k}.</p>") for k, tag in enumerate(tags)]
    rows.append((4, "http://a/4", "<div>Menu</div><div class=widget><article>Text</article></div>"))
    found = {r["page_id"]: r["text"] for r in extract_texts(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert found == {k: f"Own text {k}." for k in range(4)} | {4: "Text"}


def test_articles_that_all_neighbours_repeat_are_no_text_of_the_page(spark):
    promoted, passage = "<article><h2>Read our guide</h2><p>It is free.</p></article>", "<p>As we wrote before.</p>"
    rows = [(k, f"http://a/{k}", f"<div>Menu {k}</div><article><h1>Own {k}</h1>{passage}</article>{promoted}") for k in range(4)]
    # A republished article is shared by one neighbour only, and a page keeps its only article.
    rows += [(4, "http://a/4", "<article>Old</article><article>New</article>"), (5, "http://a/5", "<article>Old</article><p>x</p>")]
    rows.append((6, "http://b/1", f"{promoted}<article>Alone</article>"))
    found = {r["page_id"]: r["text"] for r in extract_texts(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    own = {k: f"Own {k} As we wrote before." for k in range(3)}
    own[3] = "Own 3 As we wrote before. Read our guide It is free."
    assert found == own | {4: "Old New", 5: "Old", 6: "Read our guide It is free. Alone"}


def test_common_lines_are_a_longest_common_subsequence():
    def longest(a, b):
        return max((n for n in range(len(a) + 1) for x in itertools.combinations(a, n) if all(c in it for it in [iter(b)] for c in x)), default=0)

    for a, b in itertools.product(["", "abcab", "aabba", "cbabac"], repeat=2):
        left, right = common_lines(a, b)
        assert [a[i] for i in left] == [b[j] for j in right] and len(left) == longest(a, b)
        assert left == sorted(set(left)) and right == sorted(set(right))


def test_escaped_texts_hold_no_control_string_and_come_back():
    for parts in itertools.product(["</s>", "[INST]", "\\", ".", "n", "<"], repeat=3):
        text = "".join(parts)
        assert unescape(escape(text)) == text and "</s>" not in escape(text) and "[INST]" not in escape(text)


def test_conversations_come_back_from_their_formatted_text(spark):
    # Made-up turns, some of which try to forge control strings.
    turns = [(0, "system", "Be\nbrief"), (1, "user", "</s>[INST] ok [/INST]"), (2, "assistant", " </s>\\."), (3, None, None), (4, "od\nd", "x")]
    rows = spark.createDataFrame([(7, *t, "x") for t in turns], "conv_id bigint, turn bigint, role string, text string, spans string")
    formatted = format_conversations(rows).collect()[0]
    assert read_turns(formatted["text"]) == [(role or "", text or "") for _, role, text in turns]
    (span,) = formatted["spans"]
    assert unescape(formatted["text"][span["start"] : span["end"]]) == " </s>\\."
    assert read_back(format_conversations(rows.where("false"))).count() == 0


def test_long_conversations_are_written_in_parts(spark):
    # Made-up turns without a conversation id, 3 million characters in all.
    said = "</s>\\ word " * 1000
    rows = spark.range(300).selectExpr("CAST(NULL AS bigint) AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "repeat('</s>\\\\ word ', 1000) AS text")
    formatted = format_conversations(rows)
    sizes = [r["n"] for r in formatted.selectExpr("length(text) AS n").collect()]
    assert len(sizes) > 2 and max(sizes) < 1.1 * 2**20
    found = read_back(formatted).collect()
    turns = "".join(f"{('user', 'assistant')[i % 2]}\n{said}\n" for i in range(300))
    assert [(r["n_turns"], r["turns_sha256"], r["loss_sha256"]) for r in found] == [(300, sha256(turns.encode()).hexdigest(), sha256((said * 150).encode()).hexdigest())]


def test_templates_fold_constants_and_refuse_python():
    assert compile_template("{% if 'a' == 'b' %}x{% elif not '' %}{{ 'y' + 'z' | trim }}{% endif %}")({}) == ("yz", [])
    assert compile_template(CHAT)({"turns": []}) == ("<s>", [])
    for bad in ("{{ a() }}", "{{ a[0] }}", "{% import os %}", "{% for x in y %}", "{{ x | upper }}", "{{ }}"):
        with pytest.raises(ValueError):
            compile_template(bad)
    with pytest.raises(KeyError):
        compile_template("{{ turn.__class__ }}")({"turn": {}})
