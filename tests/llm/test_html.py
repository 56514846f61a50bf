"""Tests for HTML-to-text extraction against hand-written expected layouts. The malformed markup is intentional."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flightstar.llm import jobs
from flightstar.llm.html_text import extract_text, render_page
from tests.builders import make_dataframe
from tests.compare import to_sorted_tuples
from tests.llm.corpora import read_input_table

HTML_TO_TEXT_CASES = {
    "<h1>Hi</h1><p>one\n  two<p><b>th</b>ree<br>four<div>five</div>six": "Hi\n\none two\n\nthree\nfour\n\nfive\nsix",
    "<h1>a<h2>b</h1>c</p>d<br><br>e": "a\n\nb\n\nc\n\nd\n\ne",
    "<ul><li>a<li>b<ol start=9><li>c<br>d<li>e<li value=3>f</ol><li>g</ul>h": (
        "- a\n- b\n  9. c\n     d\n  10. e\n  3. f\n- g\n\nh"
    ),
    "<dl><dt>term<dd>meaning<dt>next</dl><blockquote><p>a<p>b": "term\n  meaning\nnext\n\n  a\n\n  b",
    "x<pre>\n a  b\n\n\tc</pre>y": "x\n\n a  b\n\n\tc\n\ny",
    "a &lt;b&gt; &amp c&nbsp;&nbsp;d &#x263A; 1 < 2 <a title='>'>e</a>": "a <b> & c  d ☺ 1 < 2 e",
    "<script>x = '</p>'</script><style>p{}</style><!-- <p>no --><template><p>no</template>yes<!-- cut": "yes",
    "<p hidden>no<p style='color:red; DISPLAY: none'>no<p aria-hidden=true>yes<a href='cut": "yes",
    "<div style=visibility:hidden>no <b style=visibility:visible>yes</b></div>": "yes",
    "<details><summary>a</summary>no</details><details open>b</details><dialog>no</dialog>": "a\nb",
    "a<i style=display:block>b</i><div style=display:inline>c</div>d<svg><title/><text>e</text></svg>": "a\nb\ncde",
    "<table><caption>Fleet<tr><th>Type<th align=right>Seats<tbody><tr><td>E190-E2<td align=right>97</table>": (
        "Fleet\nType     Seats\nE190-E2     97"
    ),
    "<table><td rowspan=2>a<td colspan=2>wide cell<td>z<tr><td>b<td>c<br>d<td>e<tr hidden><td>no</table>": (
        "a  wide cell  z\n   b  c       e\n      d"
    ),
    "<table><td>漢字<td>a<tr><td>e\u0301<td>b<tr><td align=center>cc<td>d": "漢字  a\ne\u0301     b\n cc   d",
    "<b><p>one</b> line</p>next": "one line\n\nnext",
    "<table>stray<tr><td><table><td>a<td>b<tr><td>cc</table><td>d</table>": "stray\na   b  d\ncc",
}

TAGS = "p div b a ul ol li dl dd table tbody tr td caption form pre h1 blockquote select option br".split()
MARKUP_FRAGMENTS = [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")] + [
    "<td colspan=3 rowspan=2>",
    *["{}"] * 12,
]


@pytest.mark.parametrize("page", HTML_TO_TEXT_CASES)
def test_renders_expected_layout(page):
    assert render_page(page)[1] == HTML_TO_TEXT_CASES[page]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS), max_size=40))
def test_malformed_html_does_not_drop_or_duplicate_text(fragments):
    word_ids = range(fragments.count("{}"))
    text = render_page(
        "".join(fragments).format(*(f"w{word_id}w" for word_id in word_ids))
    )[1]
    assert sorted(map(int, re.findall(r"w(\d+)w", text))) == list(word_ids)


@pytest.mark.parametrize(
    "start",
    ["<div>", "<ul><li>", "<table><tr><td>", "<b><p>", "<table><td colspan=999999999>"],
)
def test_deep_nesting_preserves_all_text(start):
    assert render_page(f"{start}word " * 2000)[1].count("word") == 2000


def test_page_texts_emits_exactly_the_visible_characters(spark, small_dir):
    texts = dict(to_sorted_tuples(jobs.page_texts(spark, small_dir), "page_id", "text"))
    for page in read_input_table(small_dir, "pages").to_pylist():
        visible_text = re.sub(
            r"(?s)<head>.*</head>|<[^>]*>", "", page["html"].replace("<li>", "-")
        )
        assert "".join(texts[page["page_id"]].split()) == "".join(
            html.unescape(visible_text).split()
        )


def test_handles_edge_cases_and_column_name_collisions(spark):
    pages = [
        None,
        "",
        "",
        f"<title> A &amp;\nB </title>&#{'9' * 5000};",
        "<p>a" * 50_000,
    ]
    df = make_dataframe(
        spark,
        [(page, "mine", "mine") for page in pages],
        dict.fromkeys(["html", "text", "url"], "string"),
    )
    assert to_sorted_tuples(extract_text(df), "title", "text", "url") == [
        (None, None, "mine"),
        (None, "", "mine"),
        (None, "", "mine"),
        (None, "\n\n".join("a" * 50_000), "mine"),
        ("A & B", "\N{REPLACEMENT CHARACTER}", "mine"),
    ]
