"""Quality rules, secret scan and page text against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from vantage.llm.html_text import extract_text, parse_page
from vantage.llm.quality_rules import quality_report
from vantage.llm.secret_scan import compile_rules, find_secrets

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts_of(text):
    words = WORD.findall(text or "")
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    covered = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_quality_counts_match_plain_python(docs_of):
    make = random.Random(5)
    texts = [" ".join(make.choice(["a", "the", "of#", "é\n", "x\t", "\n"]) for _ in range(n)) for n in range(0, 90, 3)]
    texts += [None, "", "   ", "one two three four five six seven eight " * 3]
    report = docs_of(*texts).select("doc_id", quality_report(F.col("text")).alias("r")).select("doc_id", "r.*")
    for row in report.collect():
        found = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
        assert found == counts_of(texts[row.doc_id])
        assert row.base_failed == (found[0] < 20 or 100 * found[4] > 30 * found[0])
        assert not (row.kept and row.base_failed)


def test_secrets_match_regular_expressions():
    # Made-up credentials for the test.
    assign = re.compile(
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    )
    parts = ["token", "secret", "api_key", "PassWord", "=", ":", " ", '"', "abc", "AKIA", "0123456789abcdef", "é", "\n", "deadbeef"]
    make, scanner = random.Random(7), compile_rules()
    for _ in range(3000):
        text = "".join(make.choice(parts) for _ in range(make.randint(0, 25)))
        expected = [(m.start(), m.end(), "assign") for m in assign.finditer(text) if len(m[2]) >= 8]
        expected += [(m.start(), m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        expected += [(m.start(), m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        found = [s for s in find_secrets(text, scanner) if s[2] in ("assign", "access", "hex")]
        assert sorted(found) == sorted(expected), text


def test_page_text_keeps_the_article_only():
    page = (
        "<body><nav><li>menu</li></nav><article><h1>Title &amp; more</h1><p><b>One</b>\n two<br>three<p>four"
        "<div class='comments'><p>no</p></div><form>no</form></article><footer>no</footer><scr"
    )
    assert parse_page(page).text() == "Title & more\nOne two three\nfour"
    assert parse_page("").text() == "" == parse_page("<script>var a = '<p>no</p>';").text()


def test_a_side_word_within_a_name_removes_no_article():
    story = "<h1>Title</h1><p>Long story</p>"
    for page in (
        f"<div class='content-with-sidebar'><article>{story}</article><div class='sidebar'>no</div></div>",
        f"<article class='post tag-search'>{story}</article><div class='related-posts'>no</div>",
        f"<div class='sidebar-layout'><main>{story}</main></div><div id='cookie-notice'>no</div>",
        f"<article>{story}<article class='comment'>no</article></article>",
    ):
        assert parse_page(page).text() == "Title\nLong story", page
    beside = "<main><article class='card'><h3>Also</h3></article><div><h2>Title</h2><p>The real story</p></div></main>"
    assert parse_page(beside).text() == "Also\nTitle\nThe real story"
    outside = "<article><h3>Also</h3></article><div><h2>Title</h2><p>The real story</p></div>"
    assert parse_page(outside).text() == "Also\nTitle\nThe real story"


def test_very_deep_and_very_long_pages():
    assert parse_page("<div>a" * 20000).text() == "\n".join("a" * 20000)
    assert len(parse_page("<p>" + "word " * 400000).text()) == 5 * 400000 - 1


def texts_of(spark, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string, places string")
    return {r.page_id: r.text for r in extract_text(pages).collect()}


def test_text_that_all_pages_of_a_site_share_is_removed(spark):
    body = "<div class=intro><p>Welcome to our site</p></div><div class=story><p>Story number {}</p></div>"
    rows = [(i, f"http://a.example/{i}", body.format(i), "x", "y") for i in range(12)] + [(99, None, None, None, None)]
    assert texts_of(spark, rows) == {i: f"Story number {i}" for i in range(12)} | {99: ""}


def test_a_box_inside_articles_goes_and_repeated_articles_stay(spark, monkeypatch):
    page = "<article><h1>Story {0}</h1><p>Text {0}</p><h2>Notes</h2><p>More {0}</p><div><h3>News</h3><p>Get our letter</p></div></article>"
    boxed = [(i, f"http://a.example/{i}", page.format(i), None, None) for i in range(20)]
    copies = [(100 + i, f"http://b.example/{i}", "<article><h1>One</h1><p>Same text</p></article>", None, None) for i in range(20)]
    alone = [(200, "http://c.example/", page.format(0), None, None)]
    expected = {i: f"Story {i}\nText {i}\nNotes\nMore {i}" for i in range(20)}
    expected |= {100 + i: "One\nSame text" for i in range(20)}
    expected |= {200: "Story 0\nText 0\nNotes\nMore 0\nNews\nGet our letter"}
    assert texts_of(spark, boxed + copies + alone) == expected
    monkeypatch.setattr("vantage.llm.html_text.BROADCAST_BYTES", 0)
    assert texts_of(spark, boxed + copies + alone) == expected
