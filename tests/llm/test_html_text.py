"""Test visible text extraction from synthetic HTML pages."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ebbroute.llm.html_text import extract_text, render_page
from ebbroute.llm.queries import page_texts
from tests.comparing import assert_same_rows, as_tuples
from tests.llm.corpus import table_rows, with_clashing_columns

PAGES = {
    "<title>T</title><h1>A <i>b</i>c</h1><p>d\n  e<br>f<p>g": "A bc\n\nd e\nf\n\ng",
    "<div>a<div>b</div></div><div> </div>c<span style='display:block'>d</span>": "a\nb\nc\nd",
    "a<script>'</p><b>'</script><!-- <p> --><style>p{}</style>b &amp;&nbsp;&#99; < d": "ab & c < d",
    "<p hidden>a<p>b<span style='DISPLAY: none !important'>c</span><template>d</template>": "b",
    "<div style=visibility:hidden>a<b style=visibility:visible>b</b></div>": "b",
    "<details><summary>a</summary>b<p>c</details><details open>d</details>": "a\nd",
    "<ul><li>a<ol start=9><li>b<br>c<li>d</ol><li>e</ul>f": (
        "* a\n  9. b\n     c\n  10. d\n* e\n\nf"
    ),
    "<ol reversed><li>a<li value=7>b<li>c</ol>": "3. a\n7. b\n6. c",
    "<dl><dt>a<dd>b<dt>c</dl><blockquote>d<p>e</blockquote>": "a\n  b\nc\n\n  d\n\n  e",
    "a<pre>\n b\n\n  c</pre>": "a\n\n b\n\n  c",
    "<table><caption>T<th>name<th>n<tr><td>漢字x<td align=right>5<tr><td><td>1000</table>": (
        "T\nname   n\n漢字x     5\n       1000"
    ),
    "<table><tr><td rowspan=2>aa<td>b<br>c<td>d<tr><td colspan=2>eeeeee<td>f</table>": (
        "aa  b  d\n    c\n    eeeeee  f"
    ),
    "<table>top<tr><td>a<td><table><tr><td>b<td>c<tr><td>d</table></table>": "top\na  b  c\n   d",
    "<a title='>' href=x>a</a><svg><path/><text>b</text></svg><img alt=c>d<b": "abd",
}


@pytest.mark.parametrize(("html", "text"), PAGES.items())
def test_layout(html, text):
    assert render_page(html) == text


TAGS = "p div ul ol li table tr td th tbody caption b pre br h1 dd blockquote a option".split()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")]),
        max_size=40,
    )
)
def test_each_word_appears_exactly_once_for_any_tag_order(tags):
    text = render_page("".join(f"{tag} w{i} " for i, tag in enumerate(tags)))
    word_indices = [int(word[1:]) for word in text.split() if word[0] == "w"]
    assert sorted(word_indices) == list(range(len(tags)))


@pytest.mark.parametrize("opening", ["<div>", "<table><td>", "<blockquote>", "<b>"])
def test_deep_nesting_preserves_visible_text(opening):
    assert render_page(f"{opening}x " * 3000 + "<i hidden>y").split() == ["x"] * 3000


@pytest.mark.parametrize("depth", [119, 5000])
def test_text_after_deeply_nested_hidden_block_is_visible(depth):
    assert render_page(f"<p>a<div hidden>{'<span>' * depth}b</div><p>c") == "a\n\nc"


@pytest.mark.parametrize(("html", "text"), PAGES.items())
def test_layout_is_independent_of_nesting_depth(html, text):
    assert render_page("<div>" * 2000 + html) == text


def test_nested_list_has_marker_and_indent_at_every_level():
    lines = render_page("<ul><li>x" * 400).split("\n")
    assert lines == ["  " * level + "* x" for level in range(400)]


def test_handles_edge_case_rows(spark):
    rows = [
        (None, None),
        ("", ""),
        *[("<p>a", "a")] * 2,
        ("<p>ab" * 50_000, "\n\n".join(["ab"] * 50_000)),
    ]
    rows.append(("&#" + "9" * 5000, "\ufffd"))
    pages_df = with_clashing_columns(
        spark.createDataFrame(rows, "html string, expected string")
    )
    result_df = extract_text(pages_df.withColumnRenamed("kind", "text"))
    assert_same_rows(
        result_df["expected", "text", "c0"], [(text, text, "extra") for _, text in rows]
    )
    assert extract_text(pages_df.limit(0)).isEmpty()


def test_page_texts_include_menu_and_footer_but_not_scripts_or_styles(
    spark, small_tables
):
    texts = dict(as_tuples(page_texts(spark, small_tables)["page_id", "text"]))
    assert len(texts) == len(table_rows(small_tables, "pages", "page_id"))
    assert all(text.startswith("* ") and "\n© " in text for text in texts.values())
    assert not any("track(" in text or "margin" in text for text in texts.values())
