import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crosscurrent.llm import queries
from crosscurrent.llm.html_text import extract_text, render
from tests.support import get_executed_plan

CASES = {
    "inline space": ("<p> a \n <b> b</b><i>c </i> d&nbsp;&nbsp;e </p>", "a bc d  e"),
    "block spacing": (
        "<h1>T</h1><p>a</p><div>b</div><div><div>c</div></div>d<hr>e",
        "T\n\na\n\nb\nc\nd\n\ne",
    ),
    "breaks": ("<br>a<br>b<br><br>c<br><p>d</br>e", "a\nb\n\nc\n\nd\ne"),
    "implied paragraph ends": ("<p hidden>a<p>b<div>c</div>d</p>e", "b\n\nc\nd\n\ne"),
    "implied item ends": (
        "<ul><li hidden>a<li>b<ul><li>c<li>d</ul><li>e</ul>f",
        "* b\n  * c\n  * d\n* e\n\nf",
    ),
    "numbers": (
        "<ol start=9><li>a<br>b<li hidden>x<li>c<li value=3>d</ol>",
        "9. a\n   b\n10. c\n3. d",
    ),
    "definitions": (
        "<dl><dt>a<dd>b<dt>c<dd>d</dl><blockquote>e<br>f</blockquote>",
        "a\n  b\nc\n  d\n\n  e\n  f",
    ),
    "headings": ("<h1 hidden>a<h2>b</h3>c", "b\n\nc"),
    "preformatted": ("x<pre>\n a  b\n\n  c</pre>y", "x\n\n a  b\n\n  c\n\ny"),
    "head": ("<!DOCTYPE html><html><head><title>t <b></title><meta charset=x>a", "a"),
    "scripts": (
        'a<script>if (1<2) "</p><p>x"</SCRIPT >b<style>p{}</style><noscript>n</noscript>c',
        "abc",
    ),
    "comments": ("a<!-- <p>x --> b<!-->c<?php x ?><![CDATA[ x ]]>d<!-- open", "a bcd"),
    "references": (
        "&lt;p&gt; &amp;amp; &copy &#x41;&#00000000066; &nope; 1 < 2",
        "<p> &amp; © AB &nope; 1 < 2",
    ),
    "attributes": (
        """<a title="x > y" data-hidden href=/a?b='c>a</a><p class='hidden'>b""",
        "a\n\nb",
    ),
    "inline styles": (
        'a<span style="color:red; DISPLAY: none">x</span><span style=display:block>b</span>c',
        "a\nb\nc",
    ),
    "visibility": (
        'a<b style="visibility:hidden">x<i style="visibility:visible">b</i></b>',
        "a b",
    ),
    "style sheets": (
        "<p class='y x'>x<p id=s class=x>a<p class=m>b<p class=x style='display:block'>c"
        "<style>#s{display:block} /* } */ .x,q{display:none} @media print{.m{display:none}} p .m{display:none}</style>",
        "a\n\nb\n\nc",
    ),
    "closed content": (
        "<details><summary>a</summary>x</details><dialog>x</dialog><template><p>x</template>b",
        "a\nb",
    ),
    "graphics": (
        "a<svg><title/><defs><text>x</text></defs><path/><text>b</text></svg><video>x</video>",
        "ab",
    ),
    "misnested": ("<b hidden>x<div>x</b></div>a<i>b<u>c</i>d</u>", "abcd"),
    "table": (
        "<table><caption>C<tr><th>name<th>n<tr><td>a<td align=right>1<tr><td>longer<td>100</table>",
        "C\nname    n\na         1\nlonger  100",
    ),
    "implied rows": (
        "<table><tfoot><td>z<thead><td>a<td>b<tbody><td><td>d</table>",
        "a  b\n   d\nz",
    ),
    "spans": (
        "<table><tr><td rowspan=2>a<td colspan=2>wide cell<tr><td>b<td>c<tr><td>dd<td>e<td>f</table>",
        "a   wide cell\n    b  c\ndd  e  f",
    ),
    "nested table": (
        "<table><td>a<br>bb<td><table><td>c<td>d<tr><td>ee<td>f</table></table>",
        "a   c   d\nbb  ee  f",
    ),
    "wide characters": (
        "<table><td>漢字<td>a<tr><td>e\u0301<td>b</table>",
        "漢字  a\ne\u0301     b",
    ),
    "stray table content": (
        "<table>a<tr><b>b</b><td>c<td hidden>x<td>d</table><td>e<td>f",
        "ab\n\nc  d\n\ne f",
    ),
    "cut off": ('a<p>b<a href="x', "a\n\nb"),
}


@pytest.mark.parametrize(("html", "text"), CASES.values(), ids=CASES)
def test_rendering(html, text):
    assert render(html) == text


_TAGS = "p div b a ul ol li dl dd table caption tbody tr td th pre h1 br select option button svg body".split()


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.sampled_from(
            [None] * 10 + [f"<{end}{tag}>" for tag in _TAGS for end in ("", "/")]
        ),
        max_size=60,
    )
)
def test_arbitrary_visible_tags_do_not_drop_or_duplicate_text(parts):
    text = render("".join(part or f"[{index}]" for index, part in enumerate(parts)))
    assert all(
        text.count(f"[{index}]") == 1 for index, part in enumerate(parts) if not part
    )


@pytest.mark.parametrize(
    "unit",
    ["<div>", "<table><td>", "<ul><li>", "<b>", "<a ", "<!--", "<", "&#1", "9", "<td>"],
)
def test_pathological_input_renders_in_linear_time(unit):
    start_time = time.process_time()
    assert render("first &#" + unit * 20_000 + "last").startswith("first")
    assert time.process_time() - start_time < 10


def test_preserves_deeply_nested_text():
    assert render("".join(f"<div>{number}" for number in range(3000))).split() == list(
        map(str, range(3000))
    )


def test_extract_text_handles_edge_cases(spark):
    input_rows = [
        (None, None),
        (1, ""),
        (2, "<script>x"),
        (3, "<p>a"),
        (3, "<p>a"),
        (4, "word " * 200_000),
    ]
    pages = spark.createDataFrame(input_rows, "page_id long, html string").withColumn(
        "text", F.lit(0)
    )
    assert [row.text for row in extract_text(pages).collect()] == [
        "",
        "",
        "",
        "a",
        "a",
        ("word " * 200_000).strip(),
    ]
    assert extract_text(pages.limit(0)).count() == 0


def test_page_texts_renders_all_sample_pages_without_shuffle(spark, sample_folder):
    result = queries.page_texts(spark, sample_folder)
    texts = [row.text for row in result.collect()]
    assert len(texts) == queries.read(spark, sample_folder, "pages").count()
    assert all(
        text.startswith("* ") and "©" in text and "track(" not in text for text in texts
    )
    assert "Exchange" not in get_executed_plan(result)
