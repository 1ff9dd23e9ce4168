"""Tests for main text extraction. All pages and hosts are synthetic."""

import html
import re

import pytest

from tests.building import make_df
from tests.comparing import assert_rows
from tests.llm.corpora import generate_text, read_rows, write_table
from vitrine.llm import plans
from vitrine.llm.html_outline import Outline
from vitrine.llm.style_tree import extract_main_text

PAGES_SCHEMA = "page_id bigint, url string, html string"

MENU = "".join(
    f'<li><a href="/{word}">{word}</a>' for word in ("Home", "News", "About")
)
LAYOUTS = {
    "semantic": """<header><h1>Site</h1><nav><ul>{menu}</ul></nav></header><main><article><header><h1>{title}</h1>
        </header>{body}<footer>Filed under {unique}</footer></article><section id="comments"><article><p>{unique}
        </article></section></main><aside>{rotating}</aside><form><label>Mail</label></form><footer>{fixed}</footer>""",
    "classes": """<div class="page with-sidebar"><div id="cookieNotice">{fixed}</div><div class="post"><h1>{title}</h1>
        <div class="entry">{body}<div class="ad-slot">{unique}</div></div></div><div class="comment-list"><p>{unique}
        </div><div class="sidebar">{rotating}</div></div>""",
    "meaningless": """<div class="k1"><ul>{menu}</ul></div><div class="zq">{rotating}</div><div class="xv"><h1>{title}
        </h1>{body}<div class="w">Read 17{number} times. Tell your friends!</div></div><div class="yy"><p>{unique}</div>
        <div class="k2">{fixed}</div>""",
    "nameless": "<div><h1>Site</h1></div><div>{rotating}</div><div><h2>{title}</h2>{body}</div><div>{fixed}</div>",
    "tables": """<form><table><tr><td colspan=2>{fixed}<tr><td><ul>{menu}</ul><td><h1>{title}</h1>{body}
        <tr><td>{rotating}</table></form>""",
}


def make_page(layout, number):
    """Return a synthetic page's HTML and its expected article text."""
    title = generate_text(number, 5)
    paragraphs = [generate_text(100 * number + n, 50) for n in range(2 + number % 4)]
    parts = {
        "menu": MENU,
        "fixed": generate_text(-1, 150),
        "rotating": generate_text(number % 3, 12),
        "unique": generate_text(-number - 9, 40),
    }
    body = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
    return LAYOUTS[layout].format(
        title=title, body=body, number=number, **parts
    ), " ".join([title, *paragraphs])


def test_removes_site_template_for_every_layout(spark):
    cases = [
        (n, f"https://{layout}.example/{n}", *make_page(layout, n))
        for layout in LAYOUTS
        for n in range(1, 9)
    ]
    extracted = extract_main_text(
        make_df(spark, [case[:3] for case in cases], PAGES_SCHEMA)
    )
    assert_rows(
        extracted.select("url", "text"), [(url, text) for _, url, _, text in cases]
    )


def test_detects_templates_per_host(spark):
    urls = [
        "http://a.example/1",
        "HTTPS://user@A.example:8080?x",
        "//a.example#3",
        "http://b.example/",
        None,
        "no url",
    ]
    rows = [
        (n, url, f"<h1>{generate_text(n, 30)}</h1><div>Same words</div>")
        for n, url in enumerate(urls)
    ]
    expected = [
        (n, generate_text(n, 30) + " Same words" * (n > 2)) for n in range(len(urls))
    ]
    assert_rows(
        extract_main_text(make_df(spark, rows, PAGES_SCHEMA)).select("page_id", "text"),
        expected,
    )


def test_extracts_articles_from_sample_pages(spark, test_data):
    folder, expected = str(test_data / "sf0.01"), []
    for page_id, url, source in read_rows(folder, "pages", "page_id", "url", "html"):
        article = re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_rows(plans.main_texts(spark, folder), expected)


def test_handles_edge_case_pages(spark, tmp_path):
    url = "http://odd.example/"
    long_text = generate_text(0, 100_000)
    cases = [
        (1, url, None, ""),
        (2, None, "", ""),
        (3, url, "<nav>Home</nav><footer>Bye</footer>", ""),
        (None, "", "Plain 🙂 text", "Plain 🙂 text"),
        (4, url, "<div>" * 3000 + long_text, long_text),
        *[(5, "http://copies.example/", "<article><p>Twice</article>", "Twice")] * 2,
        *[
            (
                n,
                "http://copies.example/",
                f"<!-- {n} --><article><p>Twice</article>",
                "Twice",
            )
            for n in range(5, 30)
        ],
    ]
    write_table(tmp_path, "pages", [case[:3] for case in cases], PAGES_SCHEMA)
    assert_rows(
        plans.main_texts(spark, str(tmp_path)),
        [(*case[:2], case[3], len(case[3])) for case in cases],
    )


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        ("<p>a<b>b</b>c<br>d\n e<P>f</p>g", ["abc d e", "f", "g"]),
        (
            "&lt;p&gt; &amp;amp; &#233;&#x1F642;&nbsp;&bogus; 1 < 2",
            ["<p> &amp; é🙂 &bogus; 1 < 2"],
        ),
        (
            '<title>t</title><script>"</p>"</script><style>p{}</STYLE>a<!-- <p>b -->c',
            ["ac"],
        ),
        ("""<p title="a>b" data-x='c>d' it's>e""", ["e"]),
        ("<ul><li>a<li>b</ul></div>c<!-- never closed", ["a", "b", "c"]),
        ("<![CDATA[x]]><?php y ?>a<div class=", ["a"]),
        pytest.param(f"&#{'9' * 5000};&#{'0' * 5000}65;", ["�A"], id="long numbers"),
    ],
)
def test_parses_malformed_html_into_blocks(source, blocks):
    assert [block.text for block in Outline(source).blocks] == blocks
