"""Archives, URL rules and main text of small made-up pages."""

import base64
import hashlib

import time

import pytest

from postflow.llm.main_text import PageText, extract
from postflow.llm.url_rules import RULES, judge_urls
from postflow.llm.web_archives import VERSION_LINE, page_records, read_archives, write_archives

INNER = f"{VERSION_LINE}WARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
PAYLOADS = [(1, f"before {INNER}{VERSION_LINE}after"), (2, VERSION_LINE), (3, ""), (4, None), (5, VERSION_LINE), (6, "é\r\n\r\n漢"), (7, INNER * 40), (None, "no id")]


@pytest.fixture
def archives(spark, tmp_path):
    pages = spark.createDataFrame([(i, f"http://a/{i}\r\nX: 1", html, "x") for i, html in PAYLOADS], "page_id long, url string, html string, payload string")
    write_archives(pages.coalesce(1), f"{tmp_path}/archives")
    return f"{tmp_path}/archives"


def test_version_lines_inside_payloads_do_not_begin_records(spark, archives):
    found = sorted(r.payload for r in read_archives(spark, archives).collect())
    assert found == sorted([*(html or "" for i, html in PAYLOADS if i not in (2, 3)), "", ""])


def test_revisits_refer_to_the_largest_page_of_their_payload(spark, archives):
    found = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in page_records(spark, archives).collect()}
    last = {html or "": i for i, html in PAYLOADS}
    for i, html in PAYLOADS:
        data, original = (html or "").encode(), last[html or ""]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert found[i] == (len(data), digest, *(("response", None) if i == original else ("revisit", original)))


def test_archives_of_no_pages(spark, tmp_path):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/none")
    assert page_records(spark, f"{tmp_path}/none").count() == 0


URLS = {
    "http://www.Example.com/en/x?y": ("www.example.com", "/en/x", "www.example.com/en/", "allow"),
    "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
    "http://example.com/en": ("example.com", "/en", "com/", "allow"),
    "http://example.com": ("example.com", "", None, "allow"),
    "http://a.b.net/fr/#x": ("a.b.net", "/fr/", "net/fr/", "block"),
    "http://notnet/fr/": ("notnet", "/fr/", None, "allow"),
    "http://x?u=http://net/fr/": ("x", "", None, "allow"),
    "no address": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_longest_rule_decides(spark):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    pages = spark.createDataFrame([(i % 7, u, "x") for i, u in enumerate(URLS)] * 2, "page_id int, url string, verdict string")
    found = judge_urls(pages, rules).collect()
    assert sorted(map(str, (tuple(r)[1:] for r in found))) == sorted(map(str, [*URLS.values()] * 2))
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in judge_urls(pages, rules.limit(0), "block").collect()} == {"block"}


PAGE = (
    "<html><head><title>t</title><script>var x = '</p>'</script></head><body><nav>menu</nav><div class='ad'>buy</div>"
    "<article><header><h1>Head &amp; line</h1></header><p>One\n <b>two</b>three<br>four<p>Five<ul><li>six<li>seven</ul>"
    "<aside>more</aside><div id='comments'><p>first!</p></div></article><footer>(c)</footer></body></html>"
)


def test_article_text_without_surroundings():
    assert [text for text, _ in PageText(PAGE).main_blocks()] == ["Head & line", "One twothree four", "Five", "six", "seven"]


def test_only_whole_names_mark_surroundings_and_never_an_article():
    for html in (
        "<article class='post category-social'><p>Story</p></article>",
        "<div class='content has-sidebar'>Story</div>",
        "<div class='elementor-widget'><p>Story</p></div>",
        "<article class='widget'>Story</article>",
        "<div class='widget'><p><span class='promo'><article>Story</article></span></div><div class='x widget'>no</div>",
        "<div class='cookie-banner'>no</div>Story <b class='ad'>no</b><div id='comments'><p>no</div>",
        "<article>Story<div id='comments'><article class='comment'>no</article></div></article>",
        "Story" + "".join(f"<div class='{name}'>no</div>" for name in ("comment-list", "comments-area", "post-comments", "left-sidebar", "ad-container", "site-footer", "widget-area")),
        "<div class='post'><div class='entry-content main'>Story</div></div>",
    ):
        assert [text for text, _ in PageText(html).main_blocks()] == ["Story"], html


def test_blocks_that_a_site_repeats_are_removed(spark):
    html = "<body><div><div class='top'>Welcome</div><p>Story {0}</p></div><div>Bye</div></body>"
    rows = [(i, "http://site/x", html.format(i), "x") for i in range(6)] + [(9, "http://other/", html.format(9), "x"), (10, None, None, "x"), (11, "", "", "x")]
    found = {r.page_id: (r.text, r.n_chars) for r in extract(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    assert found == {i: (f"Story {i}", 7) for i in range(6)} | {9: ("Welcome\n\nStory 9\n\nBye", 21), 10: ("", 0), 11: ("", 0)}


def test_repeated_paragraphs_of_articles_stay(spark):
    rows = [(i, "http://site/x", PAGE) for i in range(8)]
    texts = {r.text for r in extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert texts == {"Head & line\n\nOne twothree four\n\nFive\n\nsix\n\nseven"}


def _texts(spark, rows):
    return {r.page_id: r.text for r in extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}


def test_copies_of_a_page_and_rare_repeats_are_no_templates(spark):
    copies = [(i, "http://copies/x", "<div><p>Story</p></div>") for i in range(30)]
    homeless = [(i, "no address", f"<p>Same</p><p>{i}</p>") for i in range(30, 40)]
    large = [(i, "http://large/x", f"<div>Top</div><p>{'Often' if i % 10 == 0 else i}</p><p>Story {i}</p>") for i in range(40, 140)]
    found = _texts(spark, copies + homeless + large)
    assert {found[i] for i in range(30)} == {"Story"}
    assert all(found[i] == f"Same\n\n{i}" for i in range(30, 40))
    assert all(found[i] == f"{'Often' if i % 10 == 0 else i}\n\nStory {i}" for i in range(40, 140))


def test_articles_lose_templates_and_limit_the_text_only_if_they_hold_most_of_it(spark):
    inside = [(i, "http://news/x", f"<div>Menu {i}</div><article><p>A long story number {i}</p><div>Join us</div></article>") for i in range(10)]
    beside = [(i, "http://cards/x", f"<div><p>A long story number {i}</p></div><article>Card {i}</article>") for i in range(10, 20)]
    found = _texts(spark, inside + beside)
    assert found == {i: f"A long story number {i}" + (f"\n\nCard {i}" if i >= 10 else "") for i in range(20)}


def test_broken_markup_gives_text():
    for html in ("<p", "<a <b>>x", "</div>x<![CDATA[y", "<!-- open", "x" * 100_000, "<div>" * 3000 + "deep"):
        PageText(html).main_blocks()


def test_reading_time_grows_with_the_page_only():
    """A made-up page of very many elements that are never closed."""
    start = time.perf_counter()
    blocks = PageText("<i>x" * 100_000 + "</b>" * 1000 + "<article>story</article>" * 1000).main_blocks()
    assert len(blocks) == 1001 and time.perf_counter() - start < 5
