"""Tests for main-text extraction. All pages, user comments and hosts are synthetic."""

import html
import random
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from plumbline.llm import queries
from plumbline.llm.html_candidates import ParsedPage
from plumbline.llm.html_extraction import extract_main_text, learn_host_paths
from tests.compare import assert_rows
from tests.llm.corpus import COLLIDING_COLUMN_NAMES, hypothesis_settings, generate_text

PAGES_SCHEMA = "page_id long, url string, html string"
BOILERPLATE_HTML = """<!DOCTYPE html><html><head><title>Site</title><style>p{}</style><script>x="</p><p>no"</script></head>
<body class="has-sidebar"><header><h1>Site name</h1></header><div class="cookie-notice">We use cookies, and more.</div>
<ul class="menu"><li><a href="/">Home<li><a href="/a">About</a></ul><main><article>
<header><h1>The  title</h1></header>
<p>First <a href="/x?a>b">link</a>ed &amp; <b>bold<br>line<p>Second&nbsp;&#65;&lt;p&gt;
<div class="ad-slot">Buy things</div><aside>See also</aside><!-- <p>hidden</p> --><p hidden>secret</p>
<ul><li>One<li>Two <span class="share">Share</span></ul><form><label>Mail</label><button>Go</button></form>
<table><tr><td>A<td>B<tr><td>C</table><footer>Posted today</footer>
<section id="comments"><article><p>A reader writes far more than the author did, and goes on and on and on and on and on
and on and on and on and on.</p></article></section></article></main><div class="sidebar"><p>Popular</p></div>
<footer>&copy; Site</footer></body></html>"""


def extract_top_candidate_text(page: str) -> str:
    parsed = ParsedPage(page)
    return parsed.text(parsed.candidates[0])


def make_blog_page(page_id: int, article: str, comments: str) -> str:
    return f'<div class="w"><div class="a1x b n-{page_id}"><p>{article}</div><div class="c"><p>{comments}</div></div>'


def make_prose_line(seed: int, num_words: int) -> str:
    return generate_text(seed, num_words).replace("\n", " ")


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            BOILERPLATE_HTML,
            "The title\nFirst linked & bold line\nSecond A<p>\nOne\nTwo\nA\nB\nC",
        ),
        ("just 1 < 2 text", "just 1 < 2 text"),
        ("<nav>Menu</nav><footer>Foot</footer><div class='ad'>Buy</div>", ""),
        (
            "<form><div class=with-sidebar><article><p>Wrapped</p></article></div></form>",
            "Wrapped",
        ),
        (
            "<div><section><p>Long first part</p></section><section><p>End</p></section></div>",
            "Long first part\nEnd",
        ),
        ("<ARTICLE><P>Cut o", "Cut o"),
        (
            "<article><b><p>Mis</b>nested</p><p>too<svg/> late<script>never closed",
            "Misnested\ntoo late",
        ),
        ("<article>Before<div class=ad>Buy</div>after</article>", "Before\nafter"),
        ("<article><a class=ad href=x><div>Buy</div></a><p>Text</p></article>", "Text"),
        (
            f"<article class='tag-social'>Short</article><div id=comments><article>{'Talk. ' * 99}",
            "Short",
        ),
        (f"&#{'9' * 5000};&#{'0' * 5000}65;", "\ufffdA"),
        ("<article></article><div id=comments><div><p>Only<p>talk</div></div>", ""),
        ("<div>" * 20_000 + "Deep", "Deep"),
    ],
    ids=range(13),
)
def test_extracts_article_from_single_page(page, text):
    assert extract_top_candidate_text(page) == text


@pytest.mark.parametrize(
    "clutter",
    [
        "<div class=commentList><p>{}</div>",
        "<div id=cookieBar>{}</div>",
        "<div class=side-bar>{}</div>",
        "<div class=sideBar>{}</div>",
        "<ins class=adsbygoogle>{}</ins>",
        "<div id=disqus_thread><p>{}</div>",
        "<p style='Visibility : hidden'>{}</p>",
        "<section><h2>12 Comments</h2><div><p>{}</div></section>",
        "<div class=comments><h1>Your views</h1><p>{}</div>",
        "<div class='post related-post'><p>{}</div>",
        "<div class=q7><h3>Related articles</h3><p>{}</div>",
    ],
)
def test_removes_boilerplate_inside_article_regardless_of_length(clutter):
    assert (
        extract_top_candidate_text(
            f"<article><h1>Title</h1><p>Text</p>{clutter.format(make_prose_line(1, 200))}</article>"
        )
        == "Title\nText"
    )


@pytest.mark.parametrize(
    "wrapper",
    [
        "<article class='post comments-open'>",
        "<div class=page-with-sidebar><div>",
        "<div class=hasSidebar>",
        "<main class=sidebar-left>",
        "<div style='backface-visibility: hidden'>",
    ],
)
def test_keeps_article_when_wrapper_attributes_contain_boilerplate_keywords(wrapper):
    assert (
        extract_top_candidate_text(
            f"{wrapper}<h1>Title</h1><p>Text<h2>Comments</h2><p>More"
        )
        == "Title\nText\nComments\nMore"
    )


@pytest.mark.parametrize(
    ("part", "page"),
    [
        ("<div class='x{n}q'>{html}</div>", "<div id=wrap>{parts}</div>"),
        ("<div>{html}</div>", "{parts}"),
        ("<td>{html}", "<table><tr>{parts}</table>"),
        ("<div class='box-{n}'>{html}</div>", "<main>{parts}</main>"),
    ],
)
def test_finds_article_without_semantic_class_names(part, page):
    links = "".join(f"<li><a href='/{n}'>{make_prose_line(n, 2)}</a>" for n in range(5))
    blocks = ["Title", make_prose_line(10, 50), make_prose_line(11, 30)]
    sections = [
        f"<h1>Site</h1><ul>{links}</ul>",
        "<h1>{}</h1><p>{}</p><ul>{links}</ul><p>{}</p>".format(*blocks, links=links),
        f"<p>{make_prose_line(12, 20)}</p>",
        "".join(f"<div><p>{make_prose_line(n, 25)}</p></div>" for n in (13, 14, 15)),
    ]
    page_html = page.format(
        parts="".join(
            part.format(n=n, html=section) for n, section in enumerate(sections)
        )
    )
    assert extract_top_candidate_text(page_html) == "\n".join(blocks)


@pytest.mark.parametrize("title", ["Title", ""])
@pytest.mark.parametrize(
    "page",
    [
        "<div class=content-sidebar-wrap><div>{h1}<p>{a}<p>{b}</div><div class=sidebar><div><p>{x}</div></div></div>",
        "<div class='widget Blog'><div>{h1}<p>{a}<p>{b}</div></div><div class='widget About'><p>{x}</div>",
        "<form>{h1}<p>{a}<p>{b}</form><div class=widget><p>{x}</div>",
        "<form><div>{h1}<p>{a}<p>{b}</div><div id=comments><div><p>{x}<p>{x}<p>{x}<p>{x}</div></div></form>",
        "<main>Home<article class='post section-social'>{h1}<p>{a}<p>{b}</article></main>",
        "<div class='story tone-comment'>{h1}<p>{a}<p>{b}</div><article class='post comment'><p>{x}</article>",
        "<article>{h1}<section id=methods><p>{a}</section><section id=discussion><p>{b}</section></article>",
        "<article>{h1}<pre><code><span class=comment>{a}</span></code></pre><span class=hljs-comment>{b}</span>",
        "<div class=intro>{h1}<p>{a}</div><div class=rest><p>{b}</div><div class=z><p>{x}</div>",
        "<div class=t>{h1}</div><div class=u><div class=v><div class=w><p>{a}<p>{b}</div></div></div>",
        "<header><h1>Site</h1></header><header class=entry-header>{h1}</header><div><p>{a}<p>{b}</div>",
    ],
)
def test_extracts_full_article_despite_misleading_names_and_wrappers(page, title):
    fields = {
        "h1": title and f"<h1>{title}</h1>",
        "a": make_prose_line(1, 60),
        "b": make_prose_line(2, 40),
        "x": make_prose_line(3, 30),
    }
    page_html = f"<nav>Menu</nav>{page.format(**fields)}<footer>Imprint</footer>"
    assert (
        extract_top_candidate_text(page_html)
        == f"{title}\n{fields['a']}\n{fields['b']}".strip()
    )


def test_heading_anchor_ids_are_not_treated_as_boilerplate():
    page = """<article><h2 id=related-work>Related work</h2><p>A<h2><span id=Market_share>Market share</span></h2><p>B
        <section id=social-impact><h2>Social impact</h2><p>C</section>
        <section id=related-posts><h2>Related posts</h2><p>D</section>"""
    assert (
        extract_top_candidate_text(page)
        == "Related work\nA\nMarket share\nB\nSocial impact\nC"
    )


def test_includes_paragraphs_after_title_container():
    blocks = ["Title", *(make_prose_line(seed, 30) for seed in range(4))]
    page = (
        "<div class=k><h1>{}</h1><p>{}<p>{}</div><div class=m><p>{}<p>{}</div>".format(
            *blocks
        )
    )
    assert extract_top_candidate_text(page) == "\n".join(blocks)


@hypothesis_settings
@given(
    st.lists(
        st.sampled_from(
            '<p> </p> <div> </div> <b> </b> <a </a> <nav> </nav> <td> <li> <!-- = " > x &'.split()
        )
    )
)
def test_malformed_html_yields_whitespace_normalized_blocks(fragments):
    text = extract_top_candidate_text(" ".join(fragments))
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n")
    )


def test_host_consensus_selects_article_over_longer_comments(table, as_if_large):
    articles = {
        page_id: make_prose_line(page_id, 80 if page_id else 5) for page_id in range(6)
    }
    rows = [
        (
            n,
            f"https://Blog.example/{n}",
            make_blog_page(n, text, make_prose_line(n + 50, 20)),
        )
        for n, text in articles.items()
    ]
    other_layout = (6, "http://blog.example:80/about", "<main><p>About us</p></main>")
    other_host = (7, "https://other.example/", rows[0][2])
    pages = table([*rows, other_layout, other_host], PAGES_SCHEMA)
    assert_rows(
        learn_host_paths(pages).drop("path"),
        [("blog.example", 5, "body > div.w > div.a1x.b.n-")],
    )
    expected = [
        *((n, text, True) for n, text in articles.items()),
        (6, "About us", False),
        (7, make_prose_line(50, 20), False),
    ]
    assert_rows(extract_main_text(pages).drop("url"), expected)


def test_outlier_votes_from_common_layout_do_not_override_rare_layout(table):
    articles = [
        make_prose_line(page_id, 5 if page_id < 3 else 80) for page_id in range(14)
    ]
    common_html = [
        make_blog_page(page_id, text, make_prose_line(page_id + 50, 20))
        for page_id, text in enumerate(articles)
    ]
    mixed_html = [
        *common_html[:12],
        *(page.replace("a1x", "gallery") for page in common_html[12:]),
    ]
    pages = table(
        [
            (page_id, "https://blog.example/", page)
            for page_id, page in enumerate(mixed_html)
        ],
        PAGES_SCHEMA,
    )
    assert_rows(
        extract_main_text(pages).drop("url"),
        [(page_id, text, True) for page_id, text in enumerate(articles)],
    )


@pytest.mark.parametrize("names", [("col-md-8", "col-md-4"), ("box-1", "box-2")])
def test_selects_short_article_over_adjacent_sidebar(table, names):
    articles = [make_prose_line(page_id, 80 if page_id else 5) for page_id in range(10)]
    layout = "<div id=post-{n}><div class={}><p>{text}</div><div class={}><p>{side}</div></div>"
    html_pages = (
        layout.format(*names, n=n, text=text, side=make_prose_line(99, 30))
        for n, text in enumerate(articles)
    )
    pages = table(
        [(page_id, "//a.example", page) for page_id, page in enumerate(html_pages)],
        PAGES_SCHEMA,
    )
    assert_rows(
        extract_main_text(pages).drop("url"),
        [(page_id, text, True) for page_id, text in enumerate(articles)],
    )


def test_finds_consensus_for_100_layouts_on_one_host(table, as_if_large):
    articles = [
        make_prose_line(page_id, 80 if page_id % 4 else 5) for page_id in range(400)
    ]
    html_pages = (
        make_blog_page(n, text, make_prose_line(n, 20)).replace("a1x", f"a{n // 4}x")
        for n, text in enumerate(articles)
    )
    pages = table(
        [
            (page_id, "https://blog.example/", page)
            for page_id, page in enumerate(html_pages)
        ],
        PAGES_SCHEMA,
    )
    assert_rows(
        extract_main_text(pages).drop("url"),
        [(page_id, text, True) for page_id, text in enumerate(articles)],
    )


def test_spark_consensus_matches_python_reference(table):
    rng, rows = random.Random(4), []
    for page_id in range(300):
        page = make_blog_page(
            page_id,
            *(
                make_prose_line(page_id + offset, rng.choice([0, 5, 20, 60]))
                for offset in range(2)
            ),
        )
        rows.append(
            (
                page_id,
                f"//host{rng.randrange(40)}",
                page.replace("a1x", f"a{rng.randrange(6)}x"),
            )
        )
    parsed_pages = [(page_id, host, ParsedPage(page)) for page_id, host, page in rows]
    votes = Counter()
    occurrences = Counter()
    for _, host, parsed in parsed_pages:
        if parsed.text(parsed.candidates[0]):
            votes[host, parsed.candidates[0].path] += 1
            occurrences.update(
                {(host, candidate.path) for candidate in parsed.candidates}
            )
    consensus_votes = {
        path: count
        for path, count in votes.items()
        if count >= max(2, occurrences[path] / 3)
    }
    expected = []
    for page_id, host, parsed in parsed_pages:
        matches = [
            candidate
            for candidate in parsed.candidates
            if (host, candidate.path) in consensus_votes
        ]
        best = min(
            matches,
            key=lambda candidate: (
                -consensus_votes[host, candidate.path],
                candidate.path,
            ),
            default=parsed.candidates[0],
        )
        expected.append((page_id, parsed.text(best), bool(matches)))
    assert_rows(extract_main_text(table(rows, PAGES_SCHEMA)).drop("url"), expected)
    assert len({row[2] for row in expected}) == 2 and any(
        row[1] != extract_top_candidate_text(rows[row[0]][2]) for row in expected
    )


def test_extracts_every_edge_case_row(table):
    paragraphs = [make_prose_line(seed, 60) for seed in range(1500)]
    cases = [
        (1, None, "<p>No address</p>", "No address"),
        (None, "not a url", "<p>No id</p>", "No id"),
        (2, "https://a.example/", None, ""),
        (3, "https://a.example/", "", ""),
        *[(4, "https://a.example/", "<article>Twice</article>", "Twice")] * 2,
        (
            5,
            "https://a.example/",
            f"<article><p>{'<p><b>'.join(paragraphs)}",
            "\n".join(paragraphs),
        ),
    ]
    pages = table([case[:3] for case in cases], PAGES_SCHEMA).selectExpr(
        "*", *(f"1 AS `{name}`" for name in (*COLLIDING_COLUMN_NAMES, "text"))
    )
    assert_rows(
        extract_main_text(pages).drop("by_consensus"),
        [(page_id, url, text) for page_id, url, _, text in cases],
    )
    assert_rows(extract_main_text(table([], PAGES_SCHEMA)), [])


def test_query_extracts_article_elements_from_sample(spark, sample_folder):
    expected = []
    for page in queries.read_corpus_table(spark, sample_folder, "pages").collect():
        parts = re.split(
            "</?(?:h1|p)>",
            re.sub("<br?>", "", re.search("(?s)<article>(.*)</article>", page.html)[1]),
        )
        text = "\n".join(
            block for part in parts if (block := " ".join(html.unescape(part).split()))
        )
        expected.append((page.page_id, page.url, text, len(text)))
    assert_rows(
        queries.page_main_texts(spark, sample_folder).drop("by_consensus"), expected
    )
