"""Test that extraction removes boilerplate and keeps articles. All sites and pages are synthetic."""

import re

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from musterbook.llm.alignment import lcs_indices
from musterbook.llm.extraction import extract_main_text
from musterbook.llm.html_lines import LineType, extract_page_lines
from tests.llm import brute_force
from tests.llm.support import (
    conflicting_columns_preserved,
    with_conflicting_columns,
    table,
    generate_text,
)
from tests.support import to_multiset

ITEMS = st.lists(st.integers(0, 5), max_size=25)
MARKUP_PARTS = [*"<>/='\"&; a", "<p", "<li>", "</", "<!--", "<script", "&#1;", "<h1>"]


def pages(spark, rows):
    return table(spark, rows, url=pa.string(), html=pa.string())


def make_non_semantic_page(site, *paragraphs):
    """Build a page with no semantic markup to distinguish boilerplate from content."""
    lines = [f"Welcome to {site}", "Sign in", *paragraphs, f"© {site}"]
    return "".join(f"<div>{line}</div>" for line in lines)


@given(ITEMS, ITEMS)
def test_alignment_is_a_longest_common_subsequence(left, right):
    indices = lcs_indices(left, right)
    remaining = iter(right)
    assert indices == sorted(set(indices))
    assert all(left[index] in remaining for index in indices)
    assert len(indices) == brute_force.lcs_length(left, right)


@pytest.mark.parametrize(
    "html, expected",
    [
        ("<p>a &amp; b&#33;\n&lt;p&gt;&nbsp; <i>c</i>d<br>e", ["a & b! <p> cd e"]),
        (
            '<title>t</title><script>"</p>"</script><style>p{}</style><!-- <p>x -->y',
            ["y"],
        ),
        (
            "<p><b>open<br><p>next</span></p>1 < 2 <a title='>'>x",
            ["open", "next", "1 < 2 x"],
        ),
        ("<nav>n</nav><aside>s</aside><form>f</form><p hidden>h</p>x<footer>f", ["x"]),
        (
            '<div class="cookieNotice">c</div><div class="shadow">x</div><a href="/">Home</a>',
            ["x"],
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>T</h1></header><p>x",
            ["T", "x"],
        ),
        (
            '<article><p>x <span class="ad">buy</span>y</p><div id="comments"><p>first!',
            ["x y"],
        ),
        (
            "<div>Offer</div><article><h1>T</h1><ul><li>a<li>b</ul></article>Offer",
            ["T", "a", "b"],
        ),
        (
            '<form><div class="has-sidebar"><h1>T</h1><p>x</p><aside>s</aside></div>',
            ["T", "x"],
        ),
        (
            "<main><h1>T</h1>Ad<article><p>The story</article></main>",
            ["T", "The story"],
        ),
        (
            "<p>The story itself</p><article>More</article>",
            ["The story itself", "More"],
        ),
        pytest.param(
            "<div>" * 20_000 + "deep" + "<a " * 20_000, ["deep"], id="never closed"
        ),
    ],
)
def test_extracts_non_boilerplate_lines_from_markup(html, expected):
    assert [
        line.text
        for line in extract_page_lines(html)
        if line.zone is not LineType.FURNITURE
    ] == expected


@given(st.lists(st.sampled_from(MARKUP_PARTS)))
def test_arbitrary_markup_yields_non_empty_trimmed_lines(parts):
    assert all(
        line.text and line.text == line.text.strip()
        for line in extract_page_lines("".join(parts))
    )


@pytest.mark.parametrize("run_pages", [1, 5, 128])
def test_page_diffing_removes_boilerplate_per_section(spark, run_pages):
    rows, expected = [], []
    for site, page_count in [
        ("big.test/news", 40),
        ("big.test/shop", 3),
        ("small.test/news", 2),
    ]:
        for i in range(page_count):
            paragraphs = [generate_text(f"{site}{i}{part}", 8) for part in "ab"]
            rows.append(
                (
                    f"https://{site}/{i}?ref=x#top",
                    make_non_semantic_page(site, *paragraphs),
                )
            )
            expected.append((rows[-1][0], "\n\n".join(paragraphs)))
    assert to_multiset(
        extract_main_text(pages(spark, rows), run_pages=run_pages)
    ) == to_multiset(expected)


def test_duplicate_pages_are_not_treated_as_boilerplate(spark):
    story_html = make_non_semantic_page("s", "story")
    rows = [(f"http://s.test/a?copy={i}", story_html) for i in range(30)]
    rows += [
        ("HTTP://S.test:80/a/", f"{story_html}<!-- 1 -->"),
        ("//s.test/b", make_non_semantic_page("s", "other")),
    ]
    rows += [
        (f"http://t.test/a?{advert}", f"<aside>{advert}</aside>story")
        for advert in "xyz"
    ]
    assert to_multiset(extract_main_text(pages(spark, rows)), "text") == {
        ("story",): 34,
        ("other",): 1,
    }


def test_keeps_shared_paragraph_when_markup_is_trusted(spark):
    html = "<article><h1>Part {}</h1><p>Same words</p><div>Print this</div></article>"
    pages_df = pages(spark, [(f"http://s.test/{i}", html.format(i)) for i in range(3)])
    trusted_markup_df = extract_main_text(pages_df)
    assert to_multiset(trusted_markup_df, "text") == to_multiset(
        [f"Part {n}\n\nSame words"] for n in range(3)
    )
    assert to_multiset(extract_main_text(pages_df, False), "text") == to_multiset(
        [f"Part {n}"] for n in range(3)
    )


def test_handles_nulls_long_pages_duplicates_and_conflicting_columns(spark):
    long_page_lines = [f"line {i}" for i in range(20_000)]
    cases = [
        (None, "<p>same", "same"),
        ("/no/host", "<p>same<p>more", "same\n\nmore"),
        ("http://s.test/null", None, ""),
        ("http://s.test/empty", "", ""),
        (
            "http://s.test/long",
            make_non_semantic_page("s", *long_page_lines),
            "\n\n".join(long_page_lines),
        ),
        *[("http://s.test/twice", make_non_semantic_page("s", "twice"), "twice")] * 2,
    ]
    result_df = extract_main_text(
        with_conflicting_columns(pages(spark, [case[:2] for case in cases]), "text")
    )
    assert to_multiset(result_df, "url", "text") == to_multiset(
        case[::2] for case in cases
    )
    assert conflicting_columns_preserved(result_df.collect())


def test_html_is_not_shuffled_when_broadcast_is_disabled(spark, configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [
        (f"http://s.test/{name}", make_non_semantic_page("s", name)) for name in "abc"
    ]
    result_df = extract_main_text(pages(spark, rows))
    result_df.explain("formatted")
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert len(shuffle_inputs) == 2 and not any(
        "html" in columns for columns in shuffle_inputs
    )
    assert any("content" in columns for columns in shuffle_inputs)
    assert to_multiset(result_df) == to_multiset((url, url[-1]) for url, _ in rows)


def test_empty_table(spark):
    assert extract_main_text(pages(spark, [])).collect() == []
