"""Tests for main text extraction from HTML. All pages are synthetic."""

from functools import cache

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from parcelwatt.llm.alignment import lcs_positions
from parcelwatt.llm.html_lines import LineRole, extract_text_lines
from parcelwatt.llm.page_differencing import extract_main_text
from tests.llm.corpus import generate_text
from tests.support import assert_same_rows, make_df, tuples

LONG_TEXT = "the whole long story"
PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_html_page(*lines: str) -> str:
    return "".join(f"<div>{line}</div>" for line in lines)


@given(
    st.lists(st.integers(0, 4), max_size=25), st.lists(st.integers(0, 4), max_size=25)
)
def test_alignment_is_a_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i, j):
        if i == len(left) or j == len(right):
            return 0
        return (
            lcs_length(i + 1, j + 1) + 1
            if left[i] == right[j]
            else max(lcs_length(i + 1, j), lcs_length(i, j + 1))
        )

    positions = lcs_positions(left, right)
    right_iter = iter(right)
    assert positions == sorted(set(positions)) and len(positions) == lcs_length(0, 0)
    assert all(left[position] in right_iter for position in positions)


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<title>T</title><script>x='</p>'</script><style>p{}</style><!-- c --><p>a</p>",
            ["a"],
        ),
        (
            "<p> a\n\t<b>b</b>c &amp;lt; &#233;&#x41;<br>d<p>e",
            ["a bc &lt; éA", "d", "e"],
        ),
        (
            "<header>h</header><nav>n</nav><p>a</p><aside>s</aside><form>f</form><footer>x</footer>",
            ["a"],
        ),
        (
            "<p class='ad top'>buy<p>a<div id=cookieBanner>ok</div><div class='has-sidebar'>b</div>",
            ["a", "b"],
        ),
        (
            "<div>x</div><article><header><h1>t</h1></header><p>a</p></article>y",
            ["t", "a"],
        ),
        (
            "<main><p>a</p><div class=comments><article><p>first!</p></article></div></main>",
            ["a"],
        ),
        ("<form><nav>n</nav><main><p>a</p></main></form>", ["a"]),
        (
            "<li><a href=/>Home</a><li>see <a href=/x>this</a> page now",
            ["see this page now"],
        ),
        ("<p>a <span class=ad>buy</span>b<span hidden>c</span></p></i></div>", ["a b"]),
        ("<![oops <p>a</p>1 < 2", ["a", "1 < 2"]),
        ("<div>" * 5000 + "deep", ["deep"]),
        (
            "<div>buy now</div><div><h1><a href=/>t</a></h1><p>the whole long story</div><p>me too",
            ["t", LONG_TEXT],
        ),
        (
            "<div class=post-header><h1>t</h1>by</div><div><p>the whole long story</div>",
            ["t", "by", LONG_TEXT],
        ),
        (
            "<form><div class=sidebar-left><nav>n</nav><h1>t</h1><p>the whole long story</div></form>",
            ["t", LONG_TEXT],
        ),
        ("<div class=banner><h1>A long site name</h1></div><p>a</p>", ["a"]),
        (
            "<article><div><h1>t</h1><p>the whole long story</div>b</article><article>c</article>",
            ["t", LONG_TEXT, "b"],
        ),
        ("&#" + "9" * 5000 + ";", ["\ufffd"]),
    ],
    ids=range(17),
)
def test_markup_rules(html, expected):
    assert [
        text for text, role in extract_text_lines(html) if role != LineRole.FURNITURE
    ] == expected


def test_removes_template_boilerplate_without_markup_hints(spark, like_a_cluster):
    rows, expected = [], []
    for page_id in range(150):
        host = f"site{page_id % 5 // 4}.example"
        section = f"section{page_id % 3}"
        article = [generate_text(page_id, 40), generate_text(page_id + 1000, 30)]
        html = make_html_page(
            f"Welcome to {host}",
            f"You are in {section}",
            article[0],
            "Tell a friend",
            article[1],
            "Bye",
        )
        rows.append(
            (
                page_id,
                f"{('http', 'HTTPS')[page_id % 2]}://{host}:80/{section}/{page_id}#top",
                html,
            )
        )
        expected.append((page_id, "\n".join(article), 4))
    result = extract_main_text(make_df(spark, PAGES_SCHEMA, rows).repartition(4))
    assert_same_rows(tuples(result, "page_id", "text", "n_shared_lines"), expected)


def test_preserves_articles_with_duplicates_shared_quotes_and_edge_cases(spark):
    article = generate_text(1, 80)
    other_article = generate_text(2, 80)
    many_lines = [f"line {n}" for n in range(20_000)]
    duplicate_row = (1, "http://a.example/news/1", make_html_page("Logo", article))
    cases = [
        (duplicate_row, article),
        (duplicate_row, article),
        (
            (2, "http://a.example/news/1?print", make_html_page("Logo", article)),
            article,
        ),
        (
            (3, "http://a.example/news/1b", make_html_page("Logo", article, "Updated")),
            f"{article}\nUpdated",
        ),
        (
            (4, "http://a.example/about", make_html_page("Logo", other_article)),
            other_article,
        ),
        (
            (4, "http://a.example/shop", make_html_page("Logo", *many_lines)),
            "\n".join(many_lines),
        ),
        (
            (
                5,
                "http://b.example/1",
                "<article><p>Quote</p><div>Print</div><p>One</p></article>",
            ),
            "Quote\nOne",
        ),
        (
            (
                6,
                "http://b.example/2",
                "<article><p>Quote</p><div>Print</div><p>Two</p></article>",
            ),
            "Quote\nTwo",
        ),
        ((7, "http://alone.example/", make_html_page("Logo", "Text")), "Logo\nText"),
        ((8, None, "<nav>Menu</nav>" + make_html_page("Logo", "x")), "Logo\nx"),
        ((None, None, make_html_page("Logo", "y")), "Logo\ny"),
        ((9, "http://a.example/news/2", None), ""),
        ((10, "", ""), ""),
    ]
    pages = make_df(spark, PAGES_SCHEMA, [row for row, _ in cases]).withColumns(
        {"text": lit(1), "host": lit(2)}
    )
    assert_same_rows(
        tuples(extract_main_text(pages), "page_id", "url", "text"),
        [(*row[:2], t) for row, t in cases],
    )


def test_empty_input(spark):
    assert extract_main_text(make_df(spark, PAGES_SCHEMA, [])).count() == 0
