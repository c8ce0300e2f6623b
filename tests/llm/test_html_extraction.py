"""Tests for HTML main text extraction. All pages, including the malformed ones, are synthetic."""

import html
import math
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ratewood.llm import queries
from ratewood.llm.html_extraction import composite_density, main_text
from ratewood.llm.page_tree import Node
from tests.llm.support import collect_by_id, generate_text

PARAGRAPHS = [
    generate_text(1, 60),
    "Short.",
    generate_text(2, 80),
    generate_text(3, 50),
]
ARTICLE_HTML = "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{i}">{generate_text(i, 4)}</a>' for i in range(9))
    + "</ul>"
)
COMMENTS_HTML = "".join(
    f'<div><a href="/u">user</a><p>{generate_text(i, 40)}</p></div>'
    for i in range(5, 9)
)


def test_composite_density_matches_formula():
    node = Node("div", None, chars=200, link_chars=20, tags=5, link_tags=2)
    base = math.log(200 / 180 * 20 + 0.3 * 200 + math.e)
    assert composite_density(node, 0.3) == pytest.approx(40 * math.log(10 * 2.5, base))


@pytest.mark.parametrize("headline", [[], ["The headline"]])
def test_finds_article_by_density_without_semantic_markup(headline):
    headline_html = "".join(f"<h1>{text}</h1>" for text in headline)
    page = f"""<div>{LINKS_HTML}</div><div>{generate_text(10, 20)}</div>
        <div><div>{headline_html}<div>{ARTICLE_HTML}{LINKS_HTML}</div></div><div>{COMMENTS_HTML}</div><div>{LINKS_HTML}</div></div>
        <div>{generate_text(11, 25)} <a href="/legal">Legal</a></div>"""
    assert main_text(page).split("\n") == [*headline, *PARAGRAPHS]


def test_second_dense_subtree_passes_threshold():
    page = f"<div>{ARTICLE_HTML}</div><div>{LINKS_HTML}</div><div>{ARTICLE_HTML}</div>"
    assert main_text(page).split("\n") == PARAGRAPHS * 2


@pytest.mark.parametrize("headline", [[], ["Title"]])
def test_merges_article_elements_and_drops_teasers(headline):
    headline_html = "".join(f"<h1>{text}</h1>" for text in headline)
    page = f"""{LINKS_HTML}<article>{headline_html}{ARTICLE_HTML}</article><article>{ARTICLE_HTML}</article>
        <article><p>End.</p></article><article><a href=/next>{generate_text(22, 8)}</a> More</article>"""
    assert main_text(page).split("\n") == [*headline, *PARAGRAPHS * 2, "End."]


@pytest.mark.parametrize("frame", ["{}", "<div>{}</div>"])
def test_keeps_headline_and_lead_before_article(frame):
    page = (
        frame.format(f"<h1>Title</h1><p>Lead.</p><article>{ARTICLE_HTML}</article>")
        + LINKS_HTML
    )
    assert main_text(page).split("\n") == ["Title", "Lead.", *PARAGRAPHS]


def test_dense_sibling_of_article_passes_threshold():
    page = f"<article>{ARTICLE_HTML}</article><div>{LINKS_HTML}</div><div>{ARTICLE_HTML}</div>"
    assert main_text(page).split("\n") == PARAGRAPHS * 2


def test_keeps_lead_and_short_continuation_sections():
    page = f"""<div><h1>Title</h1><p>Lead.</p><div class="x1">{ARTICLE_HTML}</div><div>{LINKS_HTML}</div>
        <div class="x1"><pre>end <span class="comment"># here</span></pre></div></div>
        <div class="x1">{COMMENTS_HTML}</div>"""
    assert main_text(page).split("\n") == ["Title", "Lead.", *PARAGRAPHS, "end # here"]


def test_prefers_short_article_over_long_unmarked_comment_thread():
    posts = "".join(
        f"<div><b>user {i}</b><p>{generate_text(i, 60)}</p></div>" for i in range(8)
    )
    page = f"<div><h1>Title</h1><p>{generate_text(20, 15)}</p></div><div><h3>Views</h3>{posts}</div>"
    assert main_text(page).split("\n") == ["Title", generate_text(20, 15)]


def test_keeps_nested_lead_and_linked_cells_but_drops_link_only_div():
    table = "<table><tr><td>a<td>1<tr><td><a href=/b>b</a><td>2</table>"
    page = f"""<div><div><h1>Title</h1><p>Lead.</p></div>
        <div>{ARTICLE_HTML}<div><a href=/buy>{generate_text(21, 6)}</a></div>{table}</div></div>{LINKS_HTML}"""
    assert main_text(page).split("\n") == ["Title", "Lead.", *PARAGRAPHS, *"a1b2"]


def test_removes_marked_boilerplate_regardless_of_length():
    long_text = generate_text(9, 500)
    page = f"""<form><div class="has-sidebar"><header><h1>Site</h1>{long_text}</header>
        <main><article><header><h1>Title</h1></header><p>One <span class="ad">buy</span>two
        <div class="adSlot">{long_text}</div><p hidden>no<section><p>Three</section>
        <form><label>Mail</label></form><footer>{long_text}</footer></article>
        <section id="comments"><article>{ARTICLE_HTML}</article></section></main>
        <aside>{ARTICLE_HTML}</aside><div role="dialog">{long_text}</div></div></form>"""
    assert main_text(page) == "Title\nOne two\nThree"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        ("just text < 3", "just text < 3"),
        (f"<nav>{LINKS_HTML}</nav>", ""),
        ("<p> a\n\t b&amp;amp; &eacute;&#x41;&nbsp;c </p>", "a b&amp; éA c"),
        ("<p>un<b>bro</b>ken <i>a</i> <a href=x>link</a>.", "unbroken a link."),
        (
            "<title>t</title><script>a='</p>'</script><style>p{}</style><!-- c --><p>x",
            "x",
        ),
        ("<article><p><b>a<br>b<p>c</b>d<br> <br>e</article>", "a b\ncd\ne"),
        (
            "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>",
            "a\nb\nc\nd\ne",
        ),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, "deep"),
    ],
    ids=range(9),
)
def test_splits_blocks_and_normalizes_characters(page, text):
    assert main_text(page) == text


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <h1> <a\thref> </a> <li> <td> <tr> <nav> <article> </div> <div> <b> </b> "
            "<br> </body> <svg> <![ <!-- &#x110000; & < x word".split(" ")
        )
    )
)
def test_arbitrary_markup_yields_trimmed_non_empty_lines(parts):
    text = main_text("".join(parts))
    assert all(line == " ".join(line.split()) != "" for line in text.splitlines())


def test_query_extracts_exact_article_text(spark, corpus):
    actual = collect_by_id(queries.page_texts(spark, corpus), "page_id")
    for page in queries.read(spark, corpus, "pages").collect():
        article = re.sub(
            "<b>|<br>", "", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        blocks = (
            html.unescape(block).split() for block in re.split("</?(?:p|h1)>", article)
        )
        text = "\n".join(" ".join(words) for words in blocks if words)
        assert actual.pop(page.page_id) == (page.page_id, page.url, text, len(text))
    assert not actual
