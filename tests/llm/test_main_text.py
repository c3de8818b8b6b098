"""Test main-text extraction on the sample pages and on synthetic layouts not seen during training."""

import re
from html import unescape

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.support import (
    create_documents_df,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_physical_plan, collect_sorted_rows
from tillmark.llm import queries
from tillmark.llm.html_blocks import extract_text_blocks
from tillmark.llm.labelled_blocks import create_labelled_blocks
from tillmark.llm.main_text import BlockClassifier, extract_main_text

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 35)
OTHER = generate_text(3, 70)
MENU = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5))
STORY = f"<h1>The headline</h1><p>{FIRST}<p>Short line.<p>{SECOND}"
STORY_TEXT = f"The headline {FIRST} Short line. {SECOND}"

LAYOUTS = [
    f"<header>Site name<nav>{MENU}</nav></header><article>{STORY}</article><aside>{OTHER}</aside><footer>{OTHER}",
    f'<body class="has-sidebar"><div id="cookieBanner">{OTHER}</div><div class="post">{STORY}</div>'
    f'<section id="comments"><article><p>{OTHER}</p></article></section>',
    f"<form><div>Welcome back</div><main>{STORY}<form><label>Your email</label></form></main></form>",
    f'<article>{STORY}<div class="ad">{OTHER}</div><p hidden>{OTHER}</p><button>Like</button></article><p>{OTHER}',
    f"<div><ul>{MENU}</ul></div><div>{STORY}</div><div><ul>{MENU}</ul></div><div>Made in 2020</div>",
    f'<div class="menu">{MENU}</div><div id="content">{STORY}</div><div class="sidebar"><p>{OTHER}</div>',
    f'<div class="layout sidebar-left"><div>{OTHER}</div><div class="entry-content">{STORY}</div></div>',
]


@pytest.fixture(scope="module")
def classifier(spark):
    return BlockClassifier.fit(create_labelled_blocks(spark))


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        create_documents_df(spark, rows).toDF("page_id", "html")
    ).withColumn("text", lit(0))


def extract_texts(spark, classifier, pages):
    extracted_df = extract_main_text(
        create_pages_df(spark, list(enumerate(pages))), classifier
    ).select("page_id", "text")
    return [text for _, text in sorted(extracted_df.collect())]


def test_query_extracts_article_from_every_sample_page(spark, corpus_dir):
    expected = []
    for page_id, url, html in read_sample_rows(
        corpus_dir, "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    extracted_df = queries.page_main_text(spark, corpus_dir)
    assert_rows(extracted_df, expected)
    assert "Exchange" not in get_physical_plan(extracted_df)


def test_extracts_same_article_from_different_layouts(spark, classifier):
    assert extract_texts(spark, classifier, LAYOUTS) == [STORY_TEXT] * len(LAYOUTS)


def test_handles_markup_html_entities_and_whitespace(spark, classifier):
    cases = {
        "un<b>bro</b>ken<br>line\n\t break": "unbroken line break",
        "&lt;p&gt; &amp;amp; &#233;&#x4e2d; AT&T 1 < 2": "<p> &amp; é中 AT&T 1 < 2",
        '<SCRIPT>a = "</p><p>no"</SCRIPT>yes<!-- <p>no --><style>p{}</style>': "yes",
        '<img alt="a > b">one</span></div><svg/> <svg><text>no</text></svg>two': "one two",
        f"&#{'0' * 5000}65; &#{'9' * 5000};": "A �",
        "kept <!-- never closed": "kept",
    }
    assert extract_texts(
        spark, classifier, [f"<article><p>{html}" for html in cases]
    ) == list(cases.values())


def test_decodes_binary_html_using_detected_charset(spark):
    # Synthetic pages. The last three deliberately declare an incorrect or unknown charset.
    cases = {
        '<meta charset="GB2312"><p>中文正文'.encode("gbk"): "中文正文",
        '<META content="text/html; charset=iso-8859-1"><p>café €'.encode(
            "cp1252"
        ): "café €",
        "<p>grüße".encode("utf-16"): "grüße",
        "<meta charset=latin1><p>grüße".encode(): "grüße",
        b"<meta charset=utf-16><p>caf\xe9": "caf�",
        b"<meta charset=nonsense><p>caf\xe9": "caf�",
    }
    pages = spark.createDataFrame([(page,) for page in cases], "html binary").coalesce(
        1
    )
    assert_rows(
        pages.select(extract_text_blocks("html")[0]["text"]),
        [(text,) for text in cases.values()],
    )


def test_extracts_block_features(spark):
    page = create_documents_df(
        spark,
        [
            (
                1,
                '<nav><a href="/">Home</a></nav><h2>Two words</h2><p>abc <a href="/">d</a>',
            )
        ],
    )
    assert list(map(tuple, page.select(extract_text_blocks("text")).first()[0])) == [
        ("Home", 1, 1, "furniture", False),
        ("Two words", 2, 0, "plain", True),
        ("abc d", 2, 0.25, "plain", False),
    ]


def test_long_and_pathological_pages_parse_in_linear_time(spark, classifier):
    pages = [
        "<article>" + "<p><b>word" * 30_000,
        "<div>" * 50_000 + "</i>" * 50_000,
        '<a x="' * 50_000,
        "<!" * 50_000,
    ]
    assert extract_texts(spark, classifier, pages) == [
        " ".join(["word"] * 30_000),
        "",
        "",
        "",
    ]


def test_training_labels_determine_extracted_blocks(spark):
    relabelled_df = create_labelled_blocks(spark).withColumn(
        "is_content", col("link_density") == 1
    )
    assert extract_texts(
        spark,
        BlockClassifier.fit(relabelled_df),
        [f'<p>{FIRST}<p><a href="/">Home</a>'],
    ) == ["Home"]


@pytest.mark.parametrize(
    "rows",
    [[], [(None, None), (1, ""), (2, "<nav>menu</nav>"), (2, "<nav>menu</nav>")]],
)
def test_handles_empty_input_and_pages_without_main_text(spark, classifier, rows):
    extracted_df = extract_main_text(create_pages_df(spark, rows), classifier)
    assert_rows(
        collect_sorted_rows(extracted_df, "page_id", "text"),
        [(page_id, "") for page_id, _ in rows],
    )
