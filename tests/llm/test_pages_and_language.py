import re
import time
from hashlib import sha1

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm import warc
from quarry.llm.html_text import extract_text, main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body class="has-sidebar">
<nav><ul><li><a href="/a">Home</a></li></ul></nav><div id="cookie-notice">We use cookies on this site, as all do.</div>{}
<aside>Read more of our stories here</aside><div class="comments"><p>I disagree with all of this, said a reader.</p></div>
<form><p>Sign up for our letter</p></form><footer>&copy; us</footer></body></html>"""
STORY = "<h1>A  title</h1><p>First &amp; long paragraph\n of the story, with <b>bold</b> words.<p>Short.</p><ul><li>one<li>two</ul><p>Last caf&eacute;.</p>"
TEXT = "A title\n\nFirst & long paragraph of the story, with bold words.\n\nShort.\n\none\n\ntwo\n\nLast café."


@pytest.mark.parametrize("shape", ["<article>{}</article>", "<main><div class='post'>{}</div></main>", "<div class='content'>{}</div>", "{}"])
def test_main_text_is_the_article(shape):
    assert main_text(PAGE.format(shape.format(STORY))) == TEXT


def test_pages_without_an_article(spark):
    rows = [(1, "u", None), (2, None, ""), (3, "u", "just words"), (None, "u", "<p>a<p>b"), (4, "u", "<nav>menu</nav>"), (5, "u", "<<p <b")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: (r.text, r.n_chars) for r in extract_text(pages).collect()}
    assert found[1] == found[2] == found[4] == ("", 0) and found[3] == ("just words", 10) and found[None] == ("a\n\nb", 4)
    assert extract_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize(
    "before, after",
    [
        ('<div class="layout with-sidebar">', "</div>"),
        ('<article class="post has-comments">', "</article>"),
        ('<div class="page has-sidebar"><div id="menu-left-layout">', "</div></div>"),
        ("<div>", "</div>"),
    ],
)
def test_names_of_layouts_hide_no_article(before, after):
    assert main_text(PAGE.format(before + STORY + after)) == TEXT


def test_title_and_lead_around_the_body_stay():
    body = "".join(f"<p>Paragraph {k} of a long and invented story about nothing at all.</p>" for k in range(9))
    lead = "A lead of one whole sentence that says what follows."
    text = "\n\n".join(["Title", lead, *re.findall("<p>(.*?)</p>", body)])
    assert main_text(f"<body><div><h1>Title</h1><p>{lead}</p><div>{body}</div></div></body>") == text
    header = '<div class="entry-header"><h1>Title</h1><p>by someone</p></div>'
    assert main_text(f"<article>{header}<p>{lead}</p>{body}</article>") == text


def test_deeply_nested_elements_take_linear_time():
    started = time.monotonic()
    text = main_text("<div>line " * 20_000 + '<div class="menu">x ' * 20_000)
    assert text.count("line") == 20_000 and time.monotonic() - started < 20



def test_archived_pages_come_back(spark, tmp_path):
    long, other = "é" * 700, "long page " * 200_000
    rows = [(1, "http://a/\nb", long), (2, None, long), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (6, "u", other), (None, "u", long), (2, None, long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    read = warc.read_archives(warc.write_archives(pages, str(tmp_path / "archives"))).collect()
    assert len(read) == len(rows) and all(r.intact for r in read)
    by_id = {r.record_id.rpartition(":")[2]: r for r in read}
    for i, _, html in rows:
        data, r = (html or "").encode(), by_id[str(i or "")]
        assert (r.payload_bytes, r.payload_digest) == (len(data), sha1(data).hexdigest())
        assert bytes(r.payload or b"") == (b"" if i == 1 else data)
    assert (by_id["1"].record_type, by_id["1"].refers_to) == ("revisit", "urn:page:2")
    assert {r.record_type for i, r in by_id.items() if i != "1"} == {"response"}
    assert warc.read_archives(warc.write_archives(pages.limit(0), str(tmp_path / "none"))).count() == 0


def test_a_damaged_archive_is_noticed():
    data = warc.record("urn:page:1", "u", b"payload", None)
    assert warc.parsed(data)["intact"] and not warc.parsed(data.replace(b"payload", b"payloaD"))["intact"]
    with pytest.raises(ValueError):
        warc.parsed(data[:-12])
