"""Test main-text extraction on synthetic sites."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm.html_lines import ARTICLE, FURNITURE, UNMARKED, extract_page_lines
from holdfast.llm.main_text import (
    DifferencingSettings,
    longest_common_subsequence,
    extract_main_text,
)
from holdfast.session import create_literal_df
from tests.llm.corpus import (
    collect_and_check_passthrough,
    make_text,
    with_clashing_columns,
)

sequences = st.lists(st.integers(0, 4), max_size=14)


def make_plain_page(section: str, paragraphs: list[str]) -> str:
    """Build a page whose markup does not distinguish the article from the boilerplate."""
    body = "".join(f"<div>{paragraph}</div>" for paragraph in paragraphs)
    return f"<div><a href=/>Home</a> of {section}</div><div>We use biscuits.</div>{body}<div>Imprint</div>"


def make_semantic_page(seed: int, paragraphs: list[str]) -> str:
    """Build a semantic HTML page whose boilerplate is unique, except for one repeated line inside the article."""
    body = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
    return (
        f"<nav><ul><li>{make_text(seed, 2)}</ul></nav><div class='ad'>Offer {seed}</div><div>Seen {seed} times</div>"
        f"<article>{body}<p>Tell your friends!<section id=comments><article>First {seed}</article></section></article>"
    )


@settings(deadline=None, max_examples=300)
@given(sequences, sequences)
def test_alignment_is_a_longest_common_subsequence(left, right):
    lcs_lengths = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, a in enumerate(left):
        for j, b in enumerate(right):
            lcs_lengths[i + 1][j + 1] = max(
                lcs_lengths[i][j] + (a == b),
                lcs_lengths[i][j + 1],
                lcs_lengths[i + 1][j],
            )
    positions = longest_common_subsequence(left, right)
    right_iter = iter(right)
    assert len(positions) == lcs_lengths[-1][-1] and positions == sorted(set(positions))
    assert all(left[position] in right_iter for position in positions)


@pytest.mark.parametrize(
    ("html", "lines"),
    [
        (
            "<title>t</title><script>a='</p><p>'</script><style>p{}</style>x<!-- <p> -->y",
            [("xy", UNMARKED)],
        ),
        (
            "<P title='a>b'>a &amp;lt; &#x42;&eacute;\n <b>c</b>d<br>e",
            [("a &lt; Bé cd e", UNMARKED)],
        ),
        ("<p>1 < 2<p>3", [("1 < 2", UNMARKED), ("3", UNMARKED)]),
        (
            "<header>a</header><article></span><header><h1>b</h1></header>",
            [("a", FURNITURE), ("b", ARTICLE)],
        ),
        (
            "<p class=notice>a<p>b<span class=share>c</span><i hidden>d</i>e",
            [("a", FURNITURE), ("be", UNMARKED)],
        ),
        (
            "<div class=has-sidebar><form>a<main>b</main></form></div>",
            [("a", FURNITURE), ("b", ARTICLE)],
        ),
        (
            "<p><a href=/>Home</a> | <a>About</a><p>See <a>it</a>",
            [("Home | About", FURNITURE), ("See it", UNMARKED)],
        ),
        (
            f"&#{'9' * 5000};a<script>cut off",
            [("\N{REPLACEMENT CHARACTER}a", UNMARKED)],
        ),
        ("<div>" * 20_000 + "deep" + "<a href='" * 20_000, [("deep", UNMARKED)]),
    ],
    ids=[
        "unseen",
        "references",
        "signs",
        "headers",
        "inline",
        "wrappers",
        "menus",
        "broken",
        "deep",
    ],
)
def test_extracts_and_classifies_page_lines(html, lines):
    assert extract_page_lines(html) == lines


def test_removes_site_templates_and_keeps_article_text(spark, as_at_scale):
    pages = []

    def add_page(url, html, expected_paragraphs):
        pages.append((len(pages), url, html, "\n\n".join(expected_paragraphs)))

    for i in range(40):
        section = ("news", "shop")[i % 2]
        paragraphs = [make_text(i, 20), make_text(-i - 1, 10)]
        paragraphs += ["A saying that some articles quote."] * (i % 10 == 0)
        add_page(
            f"https://plain.example/{section}/{i:02}?ref=x",
            make_plain_page(section, paragraphs),
            paragraphs,
        )
        paragraphs = paragraphs + ["A saying of three articles in a row."] * (
            i in (4, 5, 6)
        )
        add_page(
            f"http://Marked.example/{i:02}",
            make_semantic_page(i, paragraphs),
            paragraphs,
        )
    for i in range(3):
        add_page(
            f"https://plain.example/news/2x{i}",
            make_plain_page("news", [make_text("copy", 30)]),
            [make_text("copy", 30)],
        )
    long_article = [make_text(f"line {i}", 8) for i in range(5000)]
    add_page(
        "https://plain.example/shop/long",
        make_plain_page("shop", long_article),
        long_article,
    )
    add_page(
        "https://pair.example/a",
        make_plain_page("two", ["One article."]),
        ["One article."],
    )
    add_page(
        "HTTP://user@PAIR.example/b",
        make_plain_page("two", ["Another article."]),
        ["Another article."],
    )
    add_page(
        "https://alone.example/", "<div>Own</div><footer>Imprint</footer>", ["Own"]
    )
    add_page(None, "<p>Imprint<p>No address", ["Imprint", "No address"])
    add_page("", "<p>Imprint<p>Empty address", ["Imprint", "Empty address"])
    add_page("https://plain.example/news/10a", None, [])
    add_page("https://plain.example/news/12a", "", [])
    pages += [pages[0], (None, *pages[2][1:])]

    pages_df = with_clashing_columns(
        create_literal_df(
            spark, pages, "page_id long, url string, html string, wanted_text string"
        )
    )
    rows = collect_and_check_passthrough(
        extract_main_text(pages_df, DifferencingSettings(group_pages=7))
    )
    assert len(rows) == len(pages)
    assert [row["url"] for row in rows if row["text"] != row["wanted_text"]] == []
    assert {row["n_shared_lines"] for row in rows if row["page_id"] == 0} == {3}
