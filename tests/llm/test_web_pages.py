"""Main text and archives of small web pages that the tests make up."""

import hashlib

import pytest

from llm import archive, main_text

ARTICLE = "<h1>Title &amp; more</h1><p>First  paragraph\n with <b>bold</b> text.</p><p>Second one,<br>after a break.</p>"
TEXT = "Title & more First paragraph with bold text. Second one, after a break."


@pytest.mark.parametrize("html", [
    f"<body><nav><a>Home</a></nav><div class='ad'>Buy now</div><article>{ARTICLE}</article><footer>Imprint</footer></body>",
    f"<body><header><h2>Site</h2></header><main>{ARTICLE}<form><label>Mail</label></form><section id='comments'><p>Nice!</p></section></main></body>",
    f"<div class='sidebar'><p>Links</p></div><div id='content'><div>{ARTICLE}</div></div><div class='cookie-notice'>We use cookies</div>",
    f"<script>var a='</p>';</script><style>p{{}}</style><article>{ARTICLE}<aside>More</aside></article>",
    f"<article><p class='promo'>Offer{ARTICLE}</article>",
    f"<div class='layout has-sidebar'>{ARTICLE}<div class='sidebar'>Links</div></div>",
    f"<article class='post with-comments'>{ARTICLE}<div class='comments'><p>{'A long comment of a reader. ' * 20}</p></div></article>",
    f"<div class='notice'>We use cookies</div><section id='search-for-life'>{ARTICLE}</section><div id='comments'><p>{'Nice! ' * 30}</p></div>",
    f"<ul><li class='ad'>Buy<li class='ad'>More</ul><div class='search layout'>{ARTICLE}<span class='share'><span>Send</span> it</span></div>",
    "<div id='page'><p>Title &amp; more</p><div><p>First paragraph with bold text.</p><p>Second one, after a break.</p></div></div>",
])
def test_main_text(html):
    assert main_text.main_text(html) == TEXT


def test_pages_without_text():
    assert [main_text.main_text(h) for h in (None, "", "<p></p>", "<!-- x -->")] == [""] * 4
    assert main_text.main_text("no tags at all") == "no tags at all"


def test_archive_round_trip(spark, tmp_path):
    long, other = "ä" * 80, "b" * 5000
    pages = [
        (1, "http://www.example.com/a?x=1", long), (2, "https://sub.example.org/", long), (3, "http://example.com/a?x=1", other), (4, None, None),
        (5, "http://example.com/b", ""), (6, "http://example.com/c", "short"), (7, "http://example.com/c", "short"), (8, "http://example.com/ d", other),
    ]
    made = archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path))
    first = {long: 1, other: 3}
    want = {}
    for page, url, html in pages:
        payload, refers = (html or "").encode(), first.get(html, page)
        want[page] = (len(payload), hashlib.sha256(payload).hexdigest(), "response" if refers == page else "revisit", None if refers == page else refers, url)
    assert {r.page_id: tuple(r)[1:] for r in archive.read_archive(made).collect()} == want
    records = [archive.parse_record(r) for r in archive.look_up(made, "http://example.com/a?x=1")]
    assert {fields["warc-record-id"]: payload.decode() for fields, _, payload in records} == {"<urn:page:1>": long, "<urn:page:3>": other}
    assert archive.look_up(made, "http://nowhere.test/") == []


def test_pages_without_id_or_rows(spark, tmp_path):
    schema = "page_id long, url string, html string, file string, digest long"
    rows = [(None, None, "c" * 200, "own", 1), (None, "http://a.test/", "c" * 200, "own", 1), (5, "http://a.test/", "c" * 200, "own", 1), (6, " ", "c" * 200, None, None)]
    found = archive.read_archive(archive.write_archive(spark.createDataFrame(rows, schema), str(tmp_path / "some"))).collect()
    assert sorted(((r.page_id or 0, r.record_type, r.refers_to) for r in found), key=str) == [
        (0, "response", None), (0, "response", None), (5, "response", None), (6, "revisit", 5),
    ]
    assert archive.read_archive(archive.write_archive(spark.createDataFrame([], schema), str(tmp_path / "none"))).count() == 0
