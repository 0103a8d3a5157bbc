"""Test wrapper inference and main text extraction. All sites and pages are synthetic."""

import random
import re
from collections import Counter
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import canonicalize_rows, generate_text
from waferline.llm import wrappers
from waferline.llm.articles import find_article_blocks
from waferline.llm.markup import parse_page
from waferline.llm.web_text import extract_main_text, infer_wrappers

PAGES_SCHEMA = "page_id long, url string, html string"

# Layouts range from semantic HTML to markup with no meaningful tags or class names.
LAYOUTS = {
    "semantic": "<header><h1>Site</h1><nav>{menu}</nav></header><main><article><header><h1>{title}"
    '</h1></header>{first}<div class="ad">{stock}</div>{rest}<footer>{fresh}</footer></article>'
    '<section id="comments">{comments}</section></main><aside><p>{fresh}</p></aside>'
    "<form><label>Mail</label><button>Go</button></form><footer>{stock}</footer>",
    "named": '<div class="with-sidebar"><div class="top-menu">{menu}</div>'
    '<div class="cookieNotice">{stock}</div><div class="post"><h1>{title}</h1>'
    '<div class="entry">{first}{rest}</div></div>'
    '<div class="sidebar"><p>{fresh}</p></div><div class="comments">{comments}</div></div>',
    "opaque": '<div class="k1">{menu}</div><div class="k2"><div class="k3"><h1>{title}</h1>{first}'
    '<div class="k4">{stock}</div>{rest}<div class="k8">{menu}</div></div>'
    '<div class="k5"><p>{fresh}</p></div><div class="k6">{comments}</div></div>'
    '<div class="k7"><p>{legal}</p></div>',
    "bare": "<div>{menu}</div><div><h1>{title}</h1>{first}{rest}</div><div>{stock}</div>",
    "tables": "<table><tr><td>{menu}<td class=c><h1>{title}</h1>{first}{rest}"
    "<td class=r>{stock}</table>",
}


def make_site_page(layout, page_id):
    rng = random.Random(f"{layout}{page_id}")

    def random_text(min_words, max_words):
        return generate_text(rng.getrandbits(32), rng.randint(min_words, max_words))

    title = random_text(3, 8)
    blocks = [random_text(20, 70) for _ in range(rng.randint(1, 7))]
    block_templates = ["<p>{}</p>"] * 4 + [
        "<p><b>{}<br>",
        "<h2>{}</h2>",
        "<ul><li>{}</ul>",
        "<blockquote>{}</blockquote>",
    ]
    comment_template = '<div class="r1"><div class="r2">{}</div><p>{}</p></div>'
    body = LAYOUTS[layout].format(
        title=title,
        first=f"<p>{blocks[0]}</p>",
        rest="".join(rng.choice(block_templates).format(block) for block in blocks[1:]),
        menu="<ul>"
        + "".join(f'<li><a href="/">{random_text(1, 2)}</a>' for _ in range(5))
        + "</ul>",
        stock=generate_text(rng.randint(0, 2), 12),
        fresh=random_text(5, 15),
        legal=generate_text(5, 400),
        comments="".join(
            comment_template.format(random_text(1, 2), random_text(20, 90))
            for _ in range(rng.randint(0, 9))
        ),
    )
    head = f"<!DOCTYPE html><html><head><title>{title}</title><script>a='</p><p>x'</script></head>"
    return f"{head}<body>{body}</body></html>", " ".join([title, *blocks])


def infer_wrapper(*pages):
    return reduce(wrappers.generalise, (parse_page(page, False)[0] for page in pages))


def test_extracts_articles_from_all_layouts_regardless_of_partitioning(table):
    rows = [
        (layout, page_id, *make_site_page(layout, page_id))
        for layout in LAYOUTS
        for page_id in range(40)
    ]
    pages_df = table(
        [(n, f"https://{site}.example/{n}", html) for site, n, html, _ in rows],
        PAGES_SCHEMA,
    )
    expected = {f"https://{site}.example/{n}": text for site, n, _, text in rows}
    assert {
        row.url: row.text for row in extract_main_text(pages_df).collect()
    } == expected
    wrappers_df = infer_wrappers(pages_df.filter("page_id < 25"))
    assert canonicalize_rows(wrappers_df.collect()) == canonicalize_rows(
        infer_wrappers(pages_df.filter("page_id < 25").repartition(5)).collect()
    )
    assert {
        row.url: row.text for row in extract_main_text(pages_df, wrappers_df).collect()
    } == expected


def test_skewed_host_is_spread_across_partitions_in_shuffle_join(table, shuffled_joins):
    sites = ["opaque"] * 150 + [*LAYOUTS] * 40
    rows = [
        (n, f"https://{site}.example/{n}", *make_site_page(site, n))
        for n, site in enumerate(sites)
    ]
    rows.append((-1, None, "<p>No host", "No host"))
    texts_df = extract_main_text(
        table([row[:3] for row in rows], PAGES_SCHEMA), broadcast_bytes=0
    )
    results = texts_df.selectExpr("*", "spark_partition_id() as task").collect()
    assert canonicalize_rows(row[:3] for row in results) == canonicalize_rows(
        (n, url, text) for n, url, _, text in rows
    )
    assert max(Counter(row.task for row in results).values()) < 100


def test_handles_edge_case_pages(table):
    long_page_blocks = [generate_text(seed, 8) for seed in range(5000)]
    duplicate_html = "<nav>Menu</nav><article><h1>Same</h1><p class=lead>Lead</p><p>Text</p></article>"
    cases = [
        ("http://a.example", None, ""),
        ("http://a.example", "", ""),
        ("http://b.example", "<nav>Only a menu</nav><script>never closed <p>x", ""),
        (
            None,
            "<p>Fish &amp;amp; <i>chi</i>ps\n\t&#x1F642; 1 < 2<br>ok<!-- <p>no -->",
            "Fish &amp; chips 🙂 1 < 2 ok",
        ),
        ("", '<p>Text<h2 id="related-work">Related work</h2>', "Text Related work"),
        ("not a url", "no tags at all", "no tags at all"),
        (
            "http://c.example",
            '<P title="a > b">One</DIV></p></p><p>Two<img alt=it\'s',
            "One Two",
        ),
        ("http://d.example", "<div>" * 3000 + "deep", "deep"),
        (
            "http://e.example",
            "".join(f"<p>{block}" for block in long_page_blocks),
            " ".join(long_page_blocks),
        ),
        *[("http://user@F.example:80/x", duplicate_html, "Same Lead Text")] * 5,
    ]
    pages_df = table([(None, url, html) for url, html, _ in cases], PAGES_SCHEMA)
    texts_df = extract_main_text(
        pages_df.selectExpr("*", "1 as host", "2 as text", "3 as wrapper")
    )
    assert canonicalize_rows(texts_df.collect()) == canonicalize_rows(
        (None, url, text) for url, _, text in cases
    )
    assert extract_main_text(table([], PAGES_SCHEMA)).collect() == []


@pytest.mark.parametrize(
    ("pages", "expression"),
    [
        (["<h1>a</h1><p>b", "<p>c"], "(<h1>#text</h1>)?<p>#text</p>"),
        (["<div>a</div>", "<div>b</div><div>c</div>"], "(<div>#text</div>)+"),
        (
            ["<dt>a<dd>b", "<dt>c<dd>d<dt>e<dd>f", ""],
            "((<dt>#text</dt><dd>#text</dd>)+)?",
        ),
        (["<li>a<li><h2>b</h2>c"], "(<li>(<h2>#text</h2>)?#text</li>)+"),
        (["<div>a</div><div>b</div>"] * 2, "<div>#text</div><div>#text</div>"),
    ],
)
def test_mismatches_become_optional_or_repeated_groups(pages, expression):
    assert infer_wrapper(*pages).expression() == f"<html>{expression}</html>"


TAG_SOUP_STRATEGY = st.lists(
    st.sampled_from("<p> </p> <div> </div> <li> <h1> <nav> </nav> text".split()),
    max_size=9,
)


@settings(max_examples=500, deadline=None)
@given(pages=st.lists(TAG_SOUP_STRATEGY.map("".join), min_size=1, max_size=4))
def test_alignment_preserves_all_blocks(pages):
    wrapper = wrappers.from_json(
        wrappers.to_json(wrappers.finalize_wrapper(infer_wrapper(*pages)))
    )
    for markup in pages:
        page, blocks = parse_page(markup, True)
        if "+" not in page.expression():
            assert re.fullmatch(wrapper.expression(), page.expression())
        aligned = wrappers.generalise(wrapper, page)
        block_indices = sorted(i for term in aligned.walk() for i in term.blocks or ())
        assert block_indices == list(range(len(blocks)))
        article_indices = find_article_blocks(aligned)
        assert len(article_indices) == len(set(article_indices))


def test_extracted_text_is_independent_of_template_size(table):
    rows = []
    for n_links in (5, 700):
        links = "".join(
            f'<div class=m{i}><a href="/">Link</a></div>' for i in range(n_links)
        )
        for page_id in range(40):
            html, text = make_site_page("opaque", page_id)
            html = html.replace("<body>", f"<body><div class=k0>{links}</div>")
            rows.append(
                (page_id, f"https://boxes{n_links}.example/{page_id}", html, text)
            )
    pages_df = table([row[:3] for row in rows], PAGES_SCHEMA)
    assert canonicalize_rows(
        extract_main_text(pages_df).collect()
    ) == canonicalize_rows((n, url, text) for n, url, _, text in rows)
    inferred_wrappers = [
        wrappers.from_json(row.wrapper) for row in infer_wrappers(pages_df).collect()
    ]
    small_size, large_size = sorted(
        len(list(wrapper.walk())) for wrapper in inferred_wrappers
    )
    assert small_size < 1000 < large_size


def test_large_wrapper_retains_common_and_rare_terms(table):
    rows = [
        (n, "//a.example", f"<p>text</p><div class=c{n}>rare</div>") for n in range(600)
    ]
    wrapper = wrappers.from_json(
        infer_wrappers(table(rows, PAGES_SCHEMA)).first().wrapper
    )
    rare_term_counts = {f"div c{n}": 1 for n in range(600)}
    assert {term.label: term.count for term in wrapper.children} == {
        "p": 600
    } | rare_term_counts


def extract_articles(*pages):
    wrapper = wrappers.from_json(
        wrappers.to_json(wrappers.finalize_wrapper(infer_wrapper(*pages)))
    )
    return [
        " ".join(
            blocks[i] for i in find_article_blocks(wrappers.generalise(wrapper, page))
        )
        for page, blocks in (parse_page(markup, True) for markup in pages)
    ]


@pytest.mark.parametrize("depth", [1, 39, 40, 3000])
@pytest.mark.parametrize("frame", ["<div>", "<div class=frame><nav>Menu</nav>"])
def test_excludes_boilerplate_at_any_nesting_depth(frame, depth):
    texts = [generate_text(seed, 60) for seed in range(3)]
    boilerplate = (
        "<nav><p>Menu</nav><aside><p>Aside</aside><div class=comments><p>Reply</div>"
    )
    assert (
        extract_articles(
            *(f"{frame * depth}<p>{text}</p>{boilerplate}" for text in texts)
        )
        == texts
    )
    assert (
        extract_articles(f"{frame * depth}<p>{texts[0]}</p>{boilerplate}") == texts[:1]
    )


@pytest.mark.parametrize("depth", [20, 2000])
def test_extracts_all_text_from_unclosed_divs(depth):
    texts = [generate_text(seed, 8) for seed in range(depth)]
    assert extract_articles("".join(f"<div class=part>{text}" for text in texts)) == [
        " ".join(texts)
    ]
