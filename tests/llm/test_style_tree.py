"""Test main text extraction. All pages are synthetic."""

import pytest

from tabcycle.llm.markup import Page
from tabcycle.llm.pruning import extract_article_blocks
from tabcycle.llm.style_tree import extract_main_text
from tests.llm.samples import generate_words, text
from tests.support import rows

PAGES_SCHEMA = "page_id long, url string, html string"


def article(seed):
    return [
        text(generate_words(seed, 5)),
        *(
            text(generate_words(1000 * seed + paragraph, 40))
            for paragraph in range(1, 2 + seed % 3)
        ),
    ]


def make_page_without_markup_hints(seed):
    """Build a page whose template can only be distinguished from the article by comparison with other pages."""
    return (
        f"<div>{text(generate_words(70_001, 200))}</div>"
        f"<div><div class=x1><p>{text(generate_words(70_002, 60))}<div>{text(generate_words(80_000 + seed, 2))}</div></div>"
        f"<div>{''.join(f'<p>{block}' for block in article(seed))}<div>{text(generate_words(70_003, 9))}</div></div></div>"
        f"<div>Visitor {seed}, welcome in 2031</div>"
    )


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<p>a &amp; b&#233;\n  <b>c</b>d<br>e<p><i>f<br><P>g</p>h",
            ["a & bé cd e", "f", "g", "h"],
        ),
        (
            '<title>t</title><script>var t="</p>"</script><!-- <p>x --><p title="a>b">1 < 2<style>p{}',
            ["1 < 2"],
        ),
        ("<nav>menu</nav><article></article><div class=ad>buy</div><footer>end", []),
        (
            "<header><h1>Site</h1></header><article><header><h1>T</h1></header><p>body text",
            ["T", "body text"],
        ),
        (
            "<main><p>short</p><section id=comments><article><p>a far longer comment</article></main>",
            ["short"],
        ),
        (
            "<form><div class='has-sidebar'><p>whole page</p><button>Go</button></div></form>",
            ["whole page"],
        ),
        (
            "<article><p>a<span hidden>x<span>y</span></span>b<ul><li><a href=/>c</a><li>d</ul>",
            ["ab", "c", "d"],
        ),
        (
            "<div><a href=/>Home</a> <a href=/x>News</a></div><div><p>the story</div>",
            ["the story"],
        ),
        (
            "<div><h1>T</h1><p>the story</div><div><div><p>a longer, unmarked comment</div></div>",
            ["T", "the story"],
        ),
        ("just text", ["just text"]),
    ],
)
def test_extracts_article_blocks_from_single_page(html, expected):
    assert extract_article_blocks(Page(html, site=0), {}) == expected


def test_parses_deeply_nested_and_malformed_html_in_linear_time():
    for html in (
        "<div>" * 50_000 + "x",
        "x" + "</p>" * 50_000,
        "x" + "<a b='" * 50_000,
        "x" + "<!--" * 50_000,
    ):
        assert extract_article_blocks(Page(html, site=0), {}) == ["x"]


def test_entropy_pruning_removes_site_templates_and_keeps_content_of_duplicate_pages(
    frame,
):
    input_rows = [
        (seed, f"https://Big.example:80/{seed}", make_page_without_markup_hints(seed))
        for seed in range(1, 31)
    ]
    input_rows += [
        (seed, f"http://small.example/{seed}", make_page_without_markup_hints(seed))
        for seed in range(31, 34)
    ]
    input_rows += [
        (seed, "https://big.example/again", make_page_without_markup_hints(1))
        for seed in range(100, 140)
    ]
    input_rows += [
        (seed, "https://copies.example/", f"<div>only text</div><!--{seed}-->")
        for seed in range(200, 220)
    ]
    expected = [
        (seed, "\n\n".join(article(seed if seed < 100 else 1)))
        for seed in [*range(1, 34), *range(100, 140)]
    ]
    expected += [(seed, "only text") for seed in range(200, 220)]
    assert (
        rows(extract_main_text(frame(PAGES_SCHEMA, input_rows)), "page_id", "text")
        == expected
    )


def test_handles_edge_case_rows_column_collisions_and_empty_input(frame):
    long_text = text(generate_words(1, 90_000))
    input_rows = [
        (None, None, "<p>é😀", 1),
        (1, "no url", None, 2),
        (2, None, long_text, 4),
    ] + [(2, "", "<p>a", 3)] * 2
    pages_df = frame(f"{PAGES_SCHEMA}, site int", input_rows)
    expected = [
        (None, None, "é😀", 2),
        (1, "no url", "", 0),
        (2, None, long_text, len(long_text)),
    ] + [(2, "", "a", 1)] * 2
    assert rows(extract_main_text(pages_df)) == expected
    assert extract_main_text(pages_df.limit(0)).isEmpty()
