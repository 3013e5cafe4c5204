"""Tests for main text extraction from synthetic pages, with and without semantic markup."""

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import generate_text
from tests.samples import collect_sorted_rows
from wattmark.llm.corpus import SCHEMAS
from wattmark.llm.html_extraction import (
    RepetitionConfig,
    extract_main_text,
    split_into_host_batches,
    extract_host_texts,
)


def to_html_paragraphs(*texts: str) -> str:
    return "".join(f"<p>{text}</p>" for text in texts)


def article(seed: int) -> list[str]:
    quotations = [generate_text(999, 20)] if seed % 4 == 0 else []
    return [
        generate_text(seed, 8),
        *quotations,
        generate_text(seed + 300, 40),
        generate_text(seed + 600, 30),
    ]


def make_non_semantic_page(seed: int) -> str:
    """Build a page whose slogan, ad, call to action and footer are detectable only by repetition."""
    title, *body, last = article(seed)
    return (
        f"<div>{generate_text(1001, 12)}</div><div>{generate_text(1002 + seed % 2, 90)}</div>"
        f"<div><h1>{title}</h1></div><div>{to_html_paragraphs(*body, generate_text(1005, 15), last)}</div>"
        f"<div>{generate_text(1006, 120)}</div>"
    )


@pytest.mark.parametrize("shard_pages", [1000, 40])
def test_removes_host_boilerplate_by_repetition_for_any_shard_size(frame, shard_pages):
    pages = [
        (n, f"https://{'WWW.' * (n % 2)}news.test/{n}", make_non_semantic_page(n))
        for n in range(120)
    ]
    other_host_page = (
        120,
        "https://other.test/",
        to_html_paragraphs(generate_text(1006, 120)),
    )
    texts = extract_main_text(
        frame(SCHEMAS["pages"], *pages, other_host_page), shard_pages=shard_pages
    )
    expected = [" ".join(article(n)) for n in range(120)] + [generate_text(1006, 120)]
    assert collect_sorted_rows(texts, "page_id", "text") == list(enumerate(expected))


@pytest.mark.parametrize(("shard_pages", "shard_bytes"), [(4, 5000), (10_000, 2**23)])
def test_counts_repeated_blocks_across_entire_host(frame, shard_pages, shard_bytes):
    """Of 40 distinct pages, 30 share a notice and 29 share a quotation. Each ad appears on two."""
    notice = generate_text(1001, 15)
    quotation = generate_text(1002, 15)

    def make_body(n):
        return [
            generate_text(n, 40),
            *[quotation] * (n < 29),
            generate_text(n + 300, 40),
        ]

    def make_page(n):
        content = to_html_paragraphs(*make_body(n), *[notice] * (n >= 10))
        if n % 2:
            return f"<article>{content}</article>"
        return f"<div><p>{generate_text(2000 + n % 20, 60)}</div><div>{content}</div>"

    seeds = [*range(40), *[1] * 20]
    rows = [
        (i, "//news.test", f"<!-- {i} -->{make_page(n)}") for i, n in enumerate(seeds)
    ]
    pages = frame(SCHEMAS["pages"], *rows)
    texts = extract_main_text(pages, shard_pages=shard_pages, shard_bytes=shard_bytes)
    assert collect_sorted_rows(texts, "page_id", "text") == list(
        enumerate(" ".join(make_body(n)) for n in seeds)
    )


@pytest.mark.parametrize(
    ("layout", "paragraph"),
    [
        (
            "<div class=k1>{ad}</div><div class=k2><h1>{title}</h1>{body}</div>{remarks}",
            "<p>{}",
        ),
        (
            "<div class=k1>{ad}</div><h2>{title}</h2><div class=k2>{body}</div>{remarks}",
            "{}<br>",
        ),
        ("<div>{ad}</div><h1>{title}</h1>{body}{remarks}", "<div class=k3>{}</div>"),
        (
            "<h1>{title}</h1><div>{body}</div><div class=k4><p>{ad}</div>{remarks}",
            "<p>{}",
        ),
        (
            "<table><tr><td>{ad}<td><h1>{title}</h1>{body}<td>{ad}</table>{remarks}",
            "<p>{}</p>",
        ),
    ],
)
def test_removes_unique_ads_and_comments_with_non_semantic_classes(layout, paragraph):
    def make_page(seed):
        title, *body = article(seed)
        comments = (
            f"<div class=k9><p>{generate_text(9000 + 9 * seed + n, 40)}</div>"
            for n in range(5)
        )
        return layout.format(
            ad=generate_text(2000 + seed, 15),
            title=title,
            body="".join(map(paragraph.format, body)),
            remarks="".join(comments),
        )

    texts = extract_host_texts(
        [make_page(seed) for seed in range(12)], RepetitionConfig()
    )
    assert texts == [" ".join(article(seed)) for seed in range(12)]


def test_removes_boilerplate_but_preserves_duplicate_articles():
    boilerplate = generate_text(1005, 15)
    pages = [
        f"<nav>{n}</nav><article>{to_html_paragraphs(*article(n // 3), boilerplate)}</article>"
        for n in range(9)
    ]
    assert extract_host_texts(pages, RepetitionConfig()) == [
        " ".join(article(n // 3)) for n in range(9)
    ]


@pytest.mark.parametrize("element", ["article", "main"])
@pytest.mark.parametrize("size", [2, 3, 4])
def test_removes_text_repeated_on_every_page_of_small_host(size, element):
    articles = [article(n) for n in range(size)]
    pages = [
        f"<{element}>{to_html_paragraphs(*body, generate_text(1005, 15))}</{element}>"
        for body in articles
    ]
    assert extract_host_texts(pages, RepetitionConfig()) == [
        " ".join(body) for body in articles
    ]


def test_removes_per_layout_notice_but_preserves_shared_quotation(frame):
    def make_page(n):
        section, notice = (
            ("sport", generate_text(1005, 15))
            if n < 8
            else ("arts", generate_text(1006, 15))
        )
        return (
            f'<meta content="{generate_text(n, 3)}"><body class={section}><article class="post-{n}">'
            f"{to_html_paragraphs(*article(n), notice)}</article>"
        )

    expected = [" ".join(article(n)) for n in range(16)]
    assert (
        extract_host_texts([make_page(n) for n in range(16)], RepetitionConfig())
        == expected
    )
    pages = frame(
        SCHEMAS["pages"], *((n, "//news.test", make_page(n)) for n in range(16))
    )
    texts = extract_main_text(pages, shard_pages=3)
    assert collect_sorted_rows(texts, "page_id", "text") == list(enumerate(expected))


def test_preserves_article_line_repeated_only_in_ad_on_another_page():
    line = generate_text(1005, 15)
    pages = [
        f"<div class=ad>{ad}</div><article>{to_html_paragraphs(*body)}</article>"
        for ad, body in [("x", [*article(1), line]), (line, article(2))]
    ]
    assert extract_host_texts(pages, RepetitionConfig()) == [
        " ".join([*article(1), line]),
        " ".join(article(2)),
    ]


def test_preserves_same_article_with_different_headlines():
    pages = [
        f"<article><h1>{generate_text(n, 8)}</h1>{to_html_paragraphs(*article(1))}</article>"
        for n in (7, 8)
    ]
    expected = [" ".join([generate_text(n, 8), *article(1)]) for n in (7, 8)]
    assert extract_host_texts(pages, RepetitionConfig()) == expected


def test_preserves_full_text_when_all_host_pages_are_near_duplicates():
    versions = [[*article(1), generate_text(n, 10)] for n in range(8)]
    pages = [
        f"<article>{to_html_paragraphs(*version)}</article>" for version in versions
    ]
    assert extract_host_texts(pages, RepetitionConfig()) == [
        " ".join(version) for version in versions
    ]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a &amp;amp; b&#233;&nbsp;\n &lt;i&gt;<b>c</b>d<br>e 1 < 2",
            "a &amp; bé <i>cd e 1 < 2",
        ),
        (
            "<title>t</title><SCRIPT>x='<a/></p>'</script>"
            "<!-- <p>c --><style>p{}</style><p title='>'>a",
            "a",
        ),
        (
            "<header>h</header>"
            "<article><header><h1>T</h1></header><p>a<footer>f</footer></article>",
            "T a",
        ),
        (
            "<main><p>a<aside>s</aside><div class='ad-slot'>x</div><form>f</form><p>b</main>",
            "a b",
        ),
        (
            "<article><p>a</p><section id=comments><article>remark</article></section></article>",
            "a",
        ),
        (
            "<div class=has-sidebar><p>a <span hidden>x</span>b</p><p class=cookieNotice>c</div>",
            "a b",
        ),
        (
            "<form id=page><nav>n</nav><article><ul><li>a<li>b</ul></article></form>",
            "a b",
        ),
        (
            "<div><a href=/x/>one link</a> | <a href=y>another</a></div><div><p>words</div>",
            "words",
        ),
        (
            "<article><h2 id=related-work>a</h2><table><tr><td>b<td>c</table></div><script>cut",
            "a b c",
        ),
        ("<div>" * 5000 + "deep" + "<b><p>" * 5000, "deep"),
        (
            "<div class=content-sidebar><h1>T</h1><p>a<div class=sidebar>x</div></div>",
            "T a",
        ),
        (
            "<div id=header>x</div><div class=post-header><h1>T</h1></div><p>some words",
            "T some words",
        ),
        (
            "<p>a <span class=ad>x</span></p><pre><span class=comment>b</span></pre>",
            "a b",
        ),
        ("no markup", "no markup"),
        ("<nav>only a menu</nav>", ""),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_single_page_using_markup_only(page, text):
    assert extract_host_texts([page], RepetitionConfig()) == [text]


def test_handles_null_empty_long_and_duplicate_rows(frame):
    long_text = generate_text(1, 100_000)
    rows = [
        (None, None, None),
        (1, "", ""),
        (2, "not a url", long_text),
        *[(3, "//a.test", "<p>x y z")] * 600,
    ]
    pages = frame(SCHEMAS["pages"], *rows).withColumns(
        dict.fromkeys(["host", "text"], F.lit(1))
    )
    assert collect_sorted_rows(extract_main_text(pages)) == [
        (None, None, ""),
        *rows[1:3],
        *[(3, "//a.test", "x y z")] * 600,
    ]
    assert extract_main_text(frame(SCHEMAS["pages"])).isEmpty()


def test_batches_by_host_and_isolates_large_host(spark):
    pages = spark.range(200).selectExpr(
        "id", "if(id < 100, 'large', string(id % 25)) AS host"
    )
    batches = [collect_sorted_rows(batch) for batch in split_into_host_batches(pages)]
    hosts = [{host for _, host in batch} for batch in batches]
    assert hosts[0] == {"large"} and len(batches) == 3 and sum(map(len, hosts)) == 26
    assert sorted(row for batch in batches for row in batch) == collect_sorted_rows(
        pages
    )
