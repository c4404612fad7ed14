"""Test HTML extraction on synthetic sites with known article text."""

import re
from html import unescape

import pytest

from earshot.llm import queries
from earshot.llm.html_extraction import extract_main_text, extract_host_articles
from earshot.llm.page_tree import ElementLabel
from earshot.llm.wrappers import Shape, Slot, match_trees
from tests.llm.made_up import (
    PAGES_SCHEMA,
    make_dataframe,
    generate_text,
    read_rows,
    make_arrow_table,
    with_conflicting_columns,
)
from tests.support import assert_rows, settings

# Synthetic site layouts. {title} and {body} are the article; {a} to {d} are per-page boilerplate.
LAYOUTS = {
    "semantic": (
        "<header><h1>Site</h1>{a}</header><nav><a href=/>{b}</a></nav><main><article><header>"
        "<h1>{title}</h1>{a}</header>{body}<div class='ad-slot'>{c}</div><aside>{b}</aside>"
        "</article><section id=comments><article><p>{d}</article></section></main><footer>{c}"
    ),
    "named": (
        "<div class='page has-sidebar'><div id=cookieNotice>{a}</div><div class=post><h1>{title}"
        "</h1>{body}<form><label>{b}</label></form></div><div class=sidebar><p>{c}</div>"
        "<div class=comment-list><div><p>{d}</div></div></div>"
    ),
    "unnamed": (
        "<div class=q1><ul><li><a href=1>{a}</a><li><a href=2>{b}</a></ul></div><div class=q2>"
        "<h1>{title}</h1><div class=zz>{body}</div></div><div class=k><p>{c}</p></div>"
    ),
    "table": (
        "<form><table><tr><td><a href=1>{a}</a><br><a href=2>{b}</a><td><h1>{title}</h1>{body}"
        "<td>{c}<tr><td>{a}</table></form>"
    ),
}


def make_page(layout: str, seed: int, body_suffix: str = "") -> tuple[str, str]:
    """Return the HTML of a synthetic page and its expected article text."""
    title, *paragraphs = (
        generate_text(100 * seed + n, 6 + 20 * n) for n in range(3 + seed % 3)
    )
    boilerplate = {
        name: generate_text(100 * seed + 50 + n, 5) for n, name in enumerate("abc")
    }
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs) + body_suffix
    html = layout.format(
        title=title, body=body, d=generate_text(100 * seed + 60, 400), **boilerplate
    )
    return f"<html><head><title>{title}</title></head><body>{html}", "\n".join(
        [title, *paragraphs]
    )


@pytest.mark.parametrize("pages", [1, 2, 12])
@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_despite_varying_boilerplate(layout, pages):
    htmls, articles = zip(*(make_page(LAYOUTS[layout], seed) for seed in range(pages)))
    assert extract_host_articles(htmls) == list(articles)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_removing_prose_like_boilerplate_requires_page_alignment(layout):
    notice = generate_text(-7, 300)
    htmls, articles = zip(
        *(make_page(LAYOUTS[layout], n, f"<p>{notice}</p>") for n in range(1, 7))
    )
    assert extract_host_articles(htmls) == list(articles)
    assert extract_host_articles(htmls[:1]) == [f"{articles[0]}\n{notice}"]


def test_supports_multiple_layouts_per_host():
    htmls, articles = zip(
        *(make_page(layout, n) for n, layout in enumerate([*LAYOUTS.values()] * 3))
    )
    assert extract_host_articles(htmls) == list(articles)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_duplicate_articles_are_not_treated_as_boilerplate(layout):
    html, article = make_page(LAYOUTS[layout], 1)
    assert extract_host_articles([html] * 9) == [article] * 9
    assert (
        extract_host_articles([f"{html}<footer>served in {n} ms" for n in range(9)])
        == [article] * 9
    )


def test_preserves_sentence_shared_by_several_articles():
    pages = [
        make_page(LAYOUTS["semantic"], n, "<p>So it goes." * (n % 3 > 0))
        for n in range(9)
    ]
    expected = [
        article + "\nSo it goes." * (n % 3 > 0) for n, (_, article) in enumerate(pages)
    ]
    assert extract_host_articles([html for html, _ in pages]) == expected


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p> a \n\t b&nbsp;<b>c</b>d </p><p> </p><P>e<BR/>f", "a b cd\ne\nf"),
        ("&lt;p&gt; &amp;amp; &#233;&#x1F600; 1 < 2 & 3", "<p> &amp; é😀 1 < 2 & 3"),
        ("<script>a='</p>'</SCRIPT ><style>p{}</style><!-- <p>x -->y<script>z", "y"),
        ("<p title='a>b' hidden>x<p style='display: none'>y<p title=\"it's\">z", "z"),
        ("<ul><li>a<li>b<ul><li>c</ul></ul></div></li>d", "a\nb\nc\nd"),
        (
            "<p>see <a href=x>this page</a><p><a href=y>source</a>",
            "see this page\nsource",
        ),
        ("<svg/>a<svg><text>b</text></svg><button>c</button>", "a"),
        ("<div>" * 5000 + "deep", "deep"),
        ("a" + "<b c='" * 50_000, "a"),
        ("<nav>only a menu</nav>", ""),
    ],
    ids=range(10),
)
def test_html_parsing_matches_browser_behavior(html, text):
    assert extract_host_articles([html]) == [text]


@pytest.mark.parametrize("depth", [150, 5000])
def test_preserves_semantics_of_deeply_nested_elements(depth):
    open_tags = "<div>" * depth
    close_tags = "</div>" * depth
    html_with_boilerplate = (
        f"{open_tags}<nav>menu</nav><p>story</p><div class=comment>no</div><footer>end"
    )
    assert extract_host_articles([html_with_boilerplate]) == ["story"]
    nested_htmls = [
        f"<div><article><p>a{n}</p>{open_tags}b{n}{close_tags}<p>c{n}</article>"
        for n in range(3)
    ]
    assert extract_host_articles(nested_htmls) == [
        f"a{n}\nb{n}\nc{n}" for n in range(3)
    ]


def test_tree_matching_pairs_nodes_top_down_and_in_order():
    def make_node(node_cls, tag: str, *children):
        return node_cls(
            ElementLabel(tag), [*children] if node_cls is Slot else children
        )

    def make_tree(node_cls, child_tags: str):
        subtrees = {tag: make_node(node_cls, tag) for tag in "abx"}
        subtrees["c"] = make_node(
            node_cls, "c", *(make_node(node_cls, tag) for tag in "de")
        )
        return make_node(node_cls, "root", *(subtrees[tag] for tag in child_tags))

    assert match_trees(make_tree(Slot, "abc"), make_tree(Shape, "axc")) == (
        5,
        {0: 0, 2: 2},
    )
    assert match_trees(make_tree(Slot, "abc"), make_tree(Shape, "cab")) == (4, {0: 2})
    assert match_trees(make_tree(Slot, "abc"), make_node(Shape, "other")) == (0, {})


def test_extracts_sample_articles_exactly(spark, sample):
    expected = []
    for page_id, url, html in read_rows(sample, "pages", "page_id", "url", "html"):
        article = re.search("(?s)<article>(.*)</article>", html)[1].replace("<b>", "")
        blocks = (
            " ".join(unescape(block).split()) for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_rows(queries.page_texts(spark, sample), expected)


def test_splits_skewed_host_across_partitions_and_preserves_edge_cases(
    spark, no_broadcasts
):
    notice = "<p>Thank you for reading"
    skewed_rows = [
        (n, f"http://HOT.org/{n}", *make_page(LAYOUTS["unnamed"], n, notice))
        for n in range(900)
    ]
    edge_case_rows = [
        (None, None, None, ""),
        (1, "no host", "", ""),
        *[(2, "http://twice.org/", "<p>same", "same")] * 2,
        *((n, None, f"<p>{n}<p>unrelated", f"{n}\nunrelated") for n in range(3)),
        (3, "http://long.org/", "<h2>a</h2><p>b" * 40_000, "\n".join("ab" * 40_000)),
    ]
    pages_df = with_conflicting_columns(
        make_dataframe(
            spark, make_arrow_table(PAGES_SCHEMA, skewed_rows + edge_case_rows)
        )
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows = (
            extract_main_text(pages_df)
            .selectExpr("*", "spark_partition_id() AS task")
            .collect()
        )

    assert_rows(
        [row[:3] for row in rows],
        [(*row[:2], row[3]) for row in skewed_rows + edge_case_rows],
    )
    assert len({row.task for row in rows if "HOT" in (row.url or "")}) > 4


@pytest.mark.parametrize("panel_pages", [1, 3])
def test_detects_template_across_entire_host(spark, panel_pages):
    notice, rows = f"<p>{generate_text(-7, 30)}</p>", []
    for layout in ("unnamed", "semantic"):
        for n in range(90):
            # Two in every five pages duplicate the same article with different ads.
            html, article = make_page(LAYOUTS[layout], n if n % 5 > 1 else 0, notice)
            rows.append(
                (
                    n,
                    f"http://{layout}.org/{n}",
                    f"{html}<div class=ad>{n}</div>",
                    article,
                )
            )
    html, article = make_page(LAYOUTS["unnamed"], 1)
    rows += [
        (n, f"http://copies.org/{n}", f"{html}<footer>{n}", article) for n in range(9)
    ]
    result_df = extract_main_text(
        make_dataframe(spark, make_arrow_table(PAGES_SCHEMA, rows)), panel_pages
    )
    assert_rows(result_df, [(*row[:2], row[3]) for row in rows])


def test_empty_input_returns_empty_output(spark):
    assert extract_main_text(
        make_dataframe(spark, make_arrow_table(PAGES_SCHEMA, []))
    ).isEmpty()
