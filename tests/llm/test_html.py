import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termcast.llm import jobs
from termcast.llm.html_text import render_text, extract_visible_text
from tests.compare import collect_rows
from tests.llm.corpus import make_documents_df, read_rows

LAYOUT_CASES = {
    "<h1>Title</h1><p>One\n  <b>bold</b><i>word</i> <p>Two<br>lines": "Title\n\nOne boldword\n\nTwo\nlines",
    "<div>a</div><div><div>b</div></div>c<hr>d": "a\nb\nc\n\nd",
    "a<br><br>b</br>c</p>d": "a\n\nb\nc\n\nd",
    "<ul><li>a<li>b<ol start=9><li>c<li>d<br>e<li value=1>f</ol><li>g</ul>": (
        "* a\n* b\n  9. c\n  10. d\n      e\n  1. f\n* g"
    ),
    "<ol reversed><li>a<li>b</ol><ol reversed start=10><li>c<li>d</ol>": "2. a\n1. b\n\n10. c\n9. d",
    "<dl><dt>term<dd>meaning<dt>next</dl>": "term\n  meaning\nnext",
    "<p>said<blockquote><p>one<p>two</blockquote>": "said\n\n  one\n\n  two",
    "x<pre>\n  if a:\n\n    <b>b</b></pre>y": "x\n\n  if a:\n\n    b\n\ny",
    "1 < 2 &amp; 3&nbsp;&nbsp;&gt; &#x41;&copy &bogus;": "1 < 2 & 3  > A© &bogus;",
    "<a title='a > b' href=x>link</a><?php echo ?><!DOCTYPE html><![CDATA[x]]>": "link",
    "<h1>a<h2>b</h3>c": "a\n\nb\n\nc",
    "<b>a<p>b</b>c</p>d": "a\n\nbc\n\nd",
    "<table><caption>Prices<tr><th>Item<th>Cost<tr><td>Tea<td>3<tr><td>Lemonade<td>12</table>": (
        "Prices\nItem      Cost\nTea       3\nLemonade  12"
    ),
    "<table><td rowspan=2>a<td colspan=2>a wide cell<td>z<tr><td>b<td>c<td>d</table>": (
        "a  a wide cell  z\n   b  c         d"
    ),
    "<table><tr><td>中文<td>x<tr><td>abc<br>d<td>y<br>z<tr><td><td>w</table>": "中文  x\nabc   y\nd     z\n      w",
    "<table><tfoot><tr><td>end</tfoot>stray<tr><td>a<td><table><td>b<td>c</table></table>": "stray\n\na    b  c\nend",
    "<td>no table</td>": "no table",
}

HIDDEN_CONTENT_CASES = [
    "<title>no</title><meta charset=x><style>p{}</style><script>if (a<b) x='</p>no'</script>",
    "<!-- no <p> -->",
    "<span hidden>no<b>no</b></span>",
    "<SPAN STYLE='color:red; DISPLAY : none'>no</span>",
    "<noscript><p>no</noscript><template><table><td>no</template><iframe>no</iframe>",
    "<style>/* x */ .ad, #top {display:none} @media print { body {display:none} }</style><i class='a ad'>no</i>",
    "<dialog>no</dialog><input type=hidden value=no><img alt=no><video>no</video>",
    "<svg><title/><desc>no</desc><path d='M0'/></svg>",
    "<p hidden>no<div></div>",
    "<ul><li hidden>no</ul><table><tr hidden><td>no<tr><td hidden>no</table>",
]

CSS_CASES = [
    "<style media=print>p{display:none}</style><p>yes",
    "<template><style>p{display:none}</style></template><p>yes",
    "<style>.a{display:none} .b{display:block}</style><p class='b a'>yes",
    "<style>#a{display:block} p.b{display:none} .b{display:block}</style><p id=a class=b>yes<p class=b>no",
    "<style>p{display:none} .a{display:none ! important}</style><p style=display:block>yes"
    "<p class=a style=display:block>no",
    "<style>.a.b{display:none}</style><p class=a>yes<p class='b c a'>no",
    "<style>.menu{display:none} BODY.home nav .menu{display:block}</style><body class=home>"
    "<nav><div><p class=menu>yes</nav><p class=menu>no",
    "<style>main>div b{display:none}</style><main><div><div><b>no</b></div></div><nav><div><b>yes</main>",
    "<style>.wide{display:none} @media screen and (min-width: 48em){.wide{display:block} .narrow{display:none}}"
    " @media (max-width:600px){p{display:none!important}}</style><p class=wide>yes<p class=narrow>no",
    "<style><!-- i:is(a, p, b), [x='a, p, b'], a + p, .a{display:none} --></style><p>yes<p class=a>no",
    "<style>span{display:none}</style><table>yes</table><p style='/* ad */ display:none'>no",
]


@pytest.mark.parametrize("html", LAYOUT_CASES)
def test_layout(html):
    assert render_text(html) == LAYOUT_CASES[html]


@pytest.mark.parametrize("html", HIDDEN_CONTENT_CASES)
def test_omits_hidden_content_and_keeps_following_text(html):
    assert render_text(f"{html}yes") == "yes"


@pytest.mark.parametrize("html", CSS_CASES)
def test_css_cascade_determines_visibility(html):
    assert render_text(html) == "yes"


@given(
    st.lists(
        st.sampled_from([*"{}();,>*.#[]! ", "@media", "i", "/*", "display:none"]),
        max_size=30,
    )
)
def test_malformed_css_does_not_raise(css_fragments):
    assert render_text(f"<style>{''.join(css_fragments)}</style><p>yes") in ("yes", "")


def test_renders_visible_children_of_hidden_elements():
    assert (
        render_text(
            "<p style='visibility:hidden'>no <b style='visibility:visible'>yes</b> no"
        )
        == "yes"
    )
    assert (
        render_text(
            "<details><summary>yes</summary>no</details><details open>too</details>"
        )
        == "yes\ntoo"
    )
    assert (
        render_text("<select><option>no<optgroup><option selected>yes</select>")
        == "yes"
    )


@pytest.mark.parametrize(
    "unit",
    [
        "<div>w ",
        "<b><p>w </b>",
        "<ul><li>w ",
        "<table><td>w ",
        "<td>w ",
        "w </i>",
        "w < ",
    ],
)
def test_deep_nesting_renders_all_text_in_linear_time(unit):
    start_time = time.process_time()
    assert (
        render_text(
            "<style>i * > *{display:none}</style><table>" + unit * 20_000
        ).count("w")
        == 20_000
    )
    assert time.process_time() - start_time < 10


def test_out_of_range_character_reference_becomes_replacement_character():
    assert render_text(f"a&#{'9' * 5000};b") == "a\ufffdb"


TAGS = (
    "a b p div li ul ol table tr td th tbody caption h1 pre dd br body button".split()
)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*(f"<{tag}>" for tag in TAGS), *(f"</{tag}>" for tag in TAGS)]
        ),
        max_size=30,
    )
)
def test_malformed_html_does_not_drop_or_duplicate_words(tags):
    rendered = render_text("".join(f"{tag} w{i} " for i, tag in enumerate(tags)))
    assert sorted(map(int, re.findall(r"w(\d+)", rendered))) == list(range(len(tags)))


def test_extracts_text_from_edge_case_pages(spark):
    pages_df = make_documents_df(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "<p>same"),
            (3, "<p>same"),
            (None, "<p>" + "long " * 400_000),
        ],
    )
    actual = collect_rows(
        pages_df.withColumn("text", extract_visible_text("text")), "doc_id", "text"
    )
    assert actual == [
        (None, ("long " * 400_000).strip()),
        (1, ""),
        (2, ""),
        (3, "same"),
        (3, "same"),
    ]
    assert (
        make_documents_df(spark, []).select(extract_visible_text("text")).collect()
        == []
    )


def test_job_keeps_headings_and_menus_and_drops_scripts(spark, small_data):
    texts = dict(
        collect_rows(jobs.html_extraction(spark, small_data), "page_id", "text")
    )
    pages = read_rows(small_data, "pages", ["page_id", "html"])
    assert len(texts) == len(pages)
    for page_id, html in pages:
        heading = " ".join(re.search("<h1>([^<&]*)", html)[1].split())
        assert (
            heading in texts[page_id]
            and texts[page_id].startswith("* ")
            and "track(" not in texts[page_id]
        )
