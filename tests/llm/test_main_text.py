"""Tests for main text extraction. All pages, including their ads and comments, are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest

from ebbtide.llm.html_page import extract_text_blocks, token_stream
from ebbtide.llm.main_text import (
    TemplateRules,
    extract_main_text,
    host_templates,
    suffix_array,
)
from tests.llm.corpora import with_conflicting_columns, make_pages, generate_text
from tests.support import collect_by_key, collect_records

MARKUP_CASES = {
    "<p>a &amp; b&#233;&lt;p&gt;\n\t c&nbsp;d</p><p> </p><p>e": "a & bé<p> c d\ne",
    '<title>t</title><script>var t="</p>";</script><style>p{}</style><!-- <p>x --><p>k<b>ep</b>t': "kept",
    "<nav><ul><li>x</ul></nav><div class='top-ad'>y</div><article><h1>T</h1><p><b>a<br><p>b</article><p>z": "T\na\nb",
    "<header>site</header><article><header><h1>T</h1></header>a<aside>s</aside><footer>f</footer></article>": "T\na",
    "<article>a</article><section id=comments><article>nice</article></section>": "a",
    '<body class="sidebar"><div class="has-sidebar"><p class=notice>n<p title="a>b">1 < 2</div>': "1 < 2",
    "<form><main><p>a <button>press</button>b<p hidden>h</main><p>outside</form>": "a b",
    "<div><a href=/>Home</a> | <a href=/x>About us</a></div><p>See <a href=/y>this</a> page.": "See this page.",
    "<ul><li class=ad>x<li>a<li>b</ul></b></div><table><tr><td>c<td>d</table><p>cut <a hre": "a\nb\nc\nd\ncut",
    "<div class=l>side box</div><div class=m><h1>T</h1><p>a<p>b</div><div class=r><div>c1</div><div>c2": "T\na\nb",
    "<div><h1>T</h1></div><div class=part>first part</div><div class=part>second</div><div class=z>other</div>": (
        "T\nfirst part\nsecond"
    ),
    "<div><h1>T</h1><p>the story</div><article>a reply</article><article>another</article>": "T\nthe story",
    "<article><h1>T</h1>a<article>a long reply</article></article><article><h2>teaser</h2>more</article>": "T\na",
    "<form><div id=menu>m</div><div><h1>T</h1><p>a</div></form>": "T\na",
    "<nav>only a menu</nav>": "",
    f"<img src='{'x' * 10_000}'>&#{'9' * 5000};&#{'0' * 5000}65;": "\N{REPLACEMENT CHARACTER}A",
    "plain": "plain",
    "<div>" * 5000 + "word " * 100_000: " ".join(["word"] * 100_000),
    "": "",
    None: "",
}


def extract_texts(spark, rows, rules=TemplateRules()):
    pages_by_id = collect_by_key(
        extract_main_text(
            make_pages(spark, [(n, *row) for n, row in enumerate(rows)]), rules
        ),
        "page_id",
    )
    return [pages_by_id[page_id]["text"] for page_id in range(len(rows))]


def test_strips_markup_from_pages_without_template(spark):
    assert extract_texts(spark, [(None, html) for html in MARKUP_CASES]) == list(
        MARKUP_CASES.values()
    )


def test_malformed_markup_yields_trimmed_blocks(spark):
    rng = random.Random(0)
    tags = "p div article main h1 td li a nav form section script b span header".split()
    fragments = [
        f"<{slash}{tag}{attrs}>"
        for tag in tags
        for slash in ("", "/")
        for attrs in ("", " class=ad", " id='x")
    ]
    fragments += [
        "word ",
        "two words ",
        "<",
        ">",
        "&",
        "<!--",
        "-->",
        "\0",
        "\x1c",
        "\n",
        '"',
        "<span role=article>",
    ] * 6
    boilerplate = f"<p>{generate_text(rng, 12)}"
    texts = extract_texts(
        spark,
        [
            ("x://host/", boilerplate + "".join(rng.choices(fragments, k=40)))
            for _ in range(3000)
        ],
    )
    assert all(
        block and block == " ".join(block.split())
        for text in texts
        if text
        for block in text.split("\n")
    )
    assert sum(map(bool, texts)) > 1000


def test_removes_unlabelled_template_and_keeps_infrequent_passages(spark, either_join):
    rng = random.Random(1)
    blurb = generate_text(rng, 25)
    slogan = generate_text(rng, 12)
    quote = generate_text(rng, 40)
    rows, expected = [], []
    for page_id in range(40):
        title = generate_text(rng, 3)
        body = [
            generate_text(rng, 50),
            quote if page_id % 4 == 0 else generate_text(rng, 9),
            generate_text(rng, 20),
        ]
        html = f"<div>{blurb}</div><div>Start</div><h1>{title}</h1><p>{'<p>'.join(body)} {slogan}"
        html += f"<div>Posted on day{page_id} by the very same people who write all of this</div><div>Bye</div>"
        rows.append((f"http://Site.test/{page_id}", html))
        expected.append("\n".join([title, *body]))
    rows.append(("http://other.test/", f"<div>{blurb}</div>"))
    assert extract_texts(spark, rows, TemplateRules(shard_bytes=6000)) == [
        *expected,
        blurb,
    ]


def test_keeps_article_duplicated_across_urls_and_removes_shared_boilerplate(spark):
    rng = random.Random(2)
    article = generate_text(rng, 80)
    boilerplate = generate_text(rng, 12)
    bodies = [generate_text(rng, 60) for _ in range(25)]
    rows = [(f"x://same.test/{n}", f"<p>{article}") for n in range(25)]
    rows += [
        (f"x://framed.test/{n}", f"<nav>{n}</nav><article>{article}</article>")
        for n in range(25)
    ]
    rows += [
        (f"x://news.test/{n}", f"<article><p>{body}<p>{boilerplate}</article>")
        for n, body in enumerate(bodies)
    ]
    assert extract_texts(spark, rows) == [article] * 50 + bodies


def test_templates_match_brute_force_counts_regardless_of_sharding(spark):
    rng = random.Random(3)
    lines = [generate_text(rng, 10) for _ in range(30)]
    html_docs = [
        "".join(
            f"<p>{line}<p>{generate_text(rng, 2)}"
            for line in lines
            if rng.random() < 0.5
        )
        for _ in range(60)
    ]
    token_lists = [
        token_stream(extract_text_blocks(html)).split(" ") for html in html_docs
    ]
    counts = Counter(
        phrase
        for tokens in token_lists
        for phrase in set(zip(*(tokens[offset:] for offset in range(8))))
    )

    pages = make_pages(
        spark, [(n, "x://host/", html) for n, html in enumerate(html_docs * 2)]
    )
    (unsharded,), (sharded,) = (
        collect_records(host_templates(pages, TemplateRules(shard_bytes=n)))
        for n in (1 << 30, 20_000)
    )
    assert unsharded == sharded
    assert (unsharded["n_pages"], len(unsharded["phrases"])) == (
        60,
        sum(count >= 30 for count in counts.values()),
    )


@pytest.mark.parametrize("depth", [1, 3, 8, 500])
def test_suffix_array_sorts_suffixes(depth):
    tokens = np.random.default_rng(4).integers(0, 3, 300)
    suffixes, _ = suffix_array(tokens, depth)
    assert list(suffixes) == sorted(
        range(300), key=lambda start: list(tokens[start : start + depth])
    )


def test_handles_edge_case_inputs(spark):
    rows = [(1, "x://a/", "<p>same " * 9)] * 4 + [
        (None, "x://a/", None),
        (None, None, None),
        (2, "x://b/", "<br>"),
    ]
    text_counts = Counter(
        row["text"]
        for row in collect_records(
            extract_main_text(with_conflicting_columns(make_pages(spark, rows), "text"))
        )
    )
    assert text_counts == {"\n".join(["same"] * 9): 4, "": 3}
    assert extract_main_text(make_pages(spark, [])).count() == 0
