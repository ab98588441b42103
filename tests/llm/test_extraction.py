"""Tests for main text extraction: hand-written pages, held-out accuracy and optimal decoding.

All pages and their reader comments are synthetic.
"""

import re
from html import unescape
from itertools import product

import numpy as np
import pytest

from tests.llm.corpus import PAGES_SCHEMA, prose, table, add_extra_columns
from tests.support.compare import assert_same_rows
from weekone.llm import queries
from weekone.llm.extraction import (
    BoostedTrees,
    default_model,
    extract_text,
    fit_extractor,
)
from weekone.llm.extraction.boosting import BoostingConfig
from weekone.llm.extraction.dom import Forest
from weekone.llm.extraction.extractor import decode, extract_main_texts
from weekone.llm.extraction.layouts import labelled_page
from weekone.llm.inputs import read_corpus_table

TITLE = prose(6, 1)
FIRST = f"{prose(70, 2)}."
SHORT = f"{prose(2, 3)}."
LAST = f"{prose(45, 4)}."
PARAGRAPHS = f"<p>{FIRST}</p><p>{SHORT}</p><p>{LAST}</p>"
ARTICLE = f"<h1>{TITLE}</h1>{PARAGRAPHS}"
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{prose(2, n)}</a>' for n in range(10, 16))
    + "</ul>"
)


def build_comment_thread(template: str, n_words: int = 60) -> str:
    return "".join(
        template.format(prose(2, n), prose(n_words, -n)) for n in range(20, 25)
    )


LAYOUTS = {
    "tags": f"""<header><h1><a href=/>{prose(2, 5)}</a></h1><nav>{LINKS}</nav></header><main>
        <article>{ARTICLE}</article><aside><p>{prose(150, 6)}</p></aside></main>
        <footer><p>{prose(40, 7)}</p></footer>""",
    "class names": f"""<div id=cookieBanner><p>{prose(30, 5)}</p><button>OK</button></div>
        <div class="menu">{LINKS}</div><div class="layout has-sidebar"><div class="post">{ARTICLE}
        </div><div class="sidebar"><p>{prose(50, 6)}</p></div></div>
        <div class="footer">{prose(12, 7)}</div>""",
    "no hints": f"""<div class=a1>{LINKS}</div><div class=b2><div class=c3>{ARTICLE}</div>
        <div class=d4>{build_comment_thread("<div class=e5><b>{}</b><p>{}</p></div>", 30)}</div></div>
        <div class=f6>{prose(12, 7)}</div>""",
    "long comments": f"""<article>{ARTICLE}<section id="comments"><h2>{prose(1, 5)}</h2>
        {build_comment_thread("<article><h4>{}</h4><div class=content><p>{}</p></div></article>", 150)}
        </section></article>""",
    "inserts": f"""<nav>{LINKS}</nav><article><header><h1>{TITLE}</h1></header><div><p>{FIRST}</p>
        <div class="ad-slot"><p>{prose(25, 5)}</p></div><p>{SHORT}</p>
        <form><p>{prose(15, 6)}</p><input name=mail></form><p>{LAST}</p></div>
        <div><h3>{prose(2, 7)}</h3>{LINKS}</div></article>""",
    "table": f"""<table><tr><td colspan=2>{prose(3, 5)}<tr><td>{LINKS}<td>{ARTICLE}
        <tr><td colspan=2>{prose(10, 6)}</table>""",
    "one form": f"<form><div class=nav>{LINKS}</div><div id=content>{ARTICLE}</div></form>",
    "bare": ARTICLE,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_hand_written_layouts(layout):
    [text] = extract_main_texts([LAYOUTS[layout]], default_model())

    assert text.split("\n") == [TITLE, FIRST, SHORT, LAST]


EXTRA_TEXT = prose(14, 8)
PAGE_TEMPLATES = {
    "alone": "<article>{}</article>",
    "on a site": f"<nav>{LINKS}</nav><main><article>{{}}</article></main><footer>{SHORT}</footer>",
    "by name": f"<div class=menu>{LINKS}</div><div class=post>{{}}</div>",
}
BOILERPLATE_SNIPPETS = [
    f'<p class="advert">{EXTRA_TEXT}</p>',
    f'<p class="cookie-notice">{EXTRA_TEXT}</p>',
    f'<p class="comment">{EXTRA_TEXT}</p>',
    f'<ul class="comments"><li>{EXTRA_TEXT}<li>{prose(30, 9)}</ul>',
    f'<span class="advert">{EXTRA_TEXT}</span>',
    f'<ins class="ad">{EXTRA_TEXT}</ins>',
    f'<div class="cookie-notice"><p>{EXTRA_TEXT}.</p><button>OK</button></div>',
    f'<section id="comments">{build_comment_thread("<div class=comment><b>{}</b><p>{}</p></div>")}</section>',
    f"<form><h2>{SHORT}</h2><p>{EXTRA_TEXT}</p><label>{SHORT}<input type=password></label></form>",
]
CONTENT_TEMPLATES = [
    '<div class="highlight"><pre>{}</pre></div>',
    '<pre><span class="comment">{}</span></pre>',
    "<div>{}</div>",
    '<h2><a href="#part">{}</a></h2>',
    '<p><a href="/source">{}</a></p>',
    "<figure><img src=a><figcaption>{}</figcaption></figure>",
]


@pytest.mark.parametrize("frame", PAGE_TEMPLATES)
def test_drops_boilerplate_and_keeps_content_between_paragraphs(frame):
    snippets = [
        *BOILERPLATE_SNIPPETS,
        *(template.format(EXTRA_TEXT) for template in CONTENT_TEMPLATES),
    ]
    articles = [
        f"<h1>{TITLE}</h1><p>{FIRST}</p>{snippet}<p>{LAST}</p>" for snippet in snippets
    ]

    texts = extract_main_texts(
        list(map(PAGE_TEMPLATES[frame].format, articles)), default_model()
    )

    for snippet, text in zip(snippets, texts):
        extra_lines = [] if snippet in BOILERPLATE_SNIPPETS else [EXTRA_TEXT]
        assert text.split("\n") == [TITLE, FIRST, *extra_lines, LAST], snippet


@pytest.mark.parametrize("frame", ["{}", f"<nav>{LINKS}</nav><main>{{}}</main>"])
def test_page_without_article_returns_empty_text(frame):
    assert extract_main_texts(
        list(map(frame.format, BOILERPLATE_SNIPPETS)), default_model()
    ) == [""] * len(BOILERPLATE_SNIPPETS)


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("posted <relative-time>two days</relative-time> ago", "posted two days ago"),
        (f'before<span class="advert"> {EXTRA_TEXT}</span> after', "before after"),
        ('as (<span class="author">Kim Doe</span>) says', "as (Kim Doe) says"),
    ],
)
def test_inline_elements_do_not_add_line_breaks(markup, text):
    page = f"<article><h1>{TITLE}</h1><p>{FIRST} {markup} {SHORT}</p><p>{LAST}</p></article>"

    assert extract_main_texts([page], default_model()) == [
        f"{TITLE}\n{FIRST} {text} {SHORT}\n{LAST}"
    ]


def test_save_and_load_preserves_predictions(spark, tmp_path):
    pages = list(LAYOUTS.values())
    default_model().save(spark, tmp_path)

    loaded_model = BoostedTrees.load(spark, tmp_path)

    assert extract_main_texts(pages, loaded_model) == extract_main_texts(
        pages, default_model()
    )


def test_query_extracts_article_from_each_sample_page(spark, sample_dir):
    def extract_article(html: str) -> str:
        blocks = re.split(
            r"</?(?:p|h1|br)>", re.search("<article>(.*)</article>", html, re.S)[1]
        )
        lines = (
            " ".join(unescape(re.sub("<[^>]*>", "", block)).split()) for block in blocks
        )
        return "\n".join(filter(None, lines))

    pages = read_corpus_table(spark, sample_dir, "pages").collect()

    expected = [
        (
            row.page_id,
            row.url,
            extract_article(row.html),
            len(extract_article(row.html)),
        )
        for row in pages
    ]
    assert_same_rows(queries.page_texts(spark, sample_dir), expected)


def test_default_model_has_high_precision_and_recall_on_unseen_layouts():
    pages, expected = zip(*map(labelled_page, range(10**6, 10**6 + 300)))

    actual = extract_main_texts(pages, default_model())

    actual, expected = (
        set("\n".join(texts).split("\n")) for texts in (actual, expected)
    )
    correct_chars = len("".join(actual & expected))
    assert correct_chars > 0.97 * len("".join(actual))
    assert correct_chars > 0.97 * len("".join(expected))


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p> a\n\t<b>b</b>c&nbsp;d <p>&amp;lt; &#x41;&eacute; &am",
            ["a bc d", "&lt; Aé &am"],
        ),
        (
            '<SCRIPT>x = "</p><p>"</script >a<style>p {}</style><!-- <p>b --><br>c',
            ["a", "c"],
        ),
        (
            "<p title='>'>1 < 2 <3</p><img alt=\"a>b\"><div hidden>x<p>y</div>z",
            ["1 < 2 <3", "z"],
        ),
        ("<b><p>a</b> b</p></i></div><svg/>c<svg><text>d</text></svg>", ["a b", "c"]),
        ("<!DOCTYPE html><title>t</title><li>a<li>b<p class=", ["a", "b"]),
        ("a<script>never closed", ["a"]),
        ("<script>a</scripts>b</script>c", ["c"]),
        ('<svg><title/></svg>a<script src="x.js" /><p>b', ["a", "b"]),
        ("<!-->a<!--->b<!-- c --!>d", ["abd"]),
        ('<html hidden><body style="display:none"><p>a', ["a"]),
        pytest.param(
            f"&#{'9' * 5000};&#{'0' * 5000}65;&#0;",
            ["\ufffdA\ufffd"],
            id="long numbers",
        ),
    ],
)
def test_parses_malformed_html_like_a_browser(html, blocks):
    assert Forest.parse([html]).texts == blocks


def test_decode_finds_optimal_consistent_labelling():
    rng = np.random.default_rng(0)
    for _ in range(30):
        parent = np.array([0, *(rng.integers(node) for node in range(1, 9))])
        log_odds = rng.normal(size=9)
        candidates = map(np.array, product([False, True], repeat=9))
        consistent = [
            labels for labels in candidates if (labels <= labels[parent]).all()
        ]

        assert decode(parent, log_odds) == max(consistent, key=log_odds.dot).tolist()


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(0).integers(0, 10, (3, 4000)).astype(np.float32)
    labels = (features[0] > 3) ^ (features[2] > 6)

    model = BoostingConfig(trees=20, feature_share=1).fit(
        features[:, :3000].copy(), labels[:3000]
    )

    assert ((model.log_odds(features[:, 3000:]) > 0) == labels[3000:]).all()


def test_fit_extractor_learns_custom_labels(spark):
    def make_example(seed: int) -> tuple[str, str]:
        target_text = prose(9, -seed)
        return (
            f"<article><p>{prose(30, seed)}</p></article><footer>{target_text}</footer>",
            target_text,
        )

    labelled_df = table(
        spark,
        [*map(make_example, range(1, 60)), (None, "x")],
        "html string, text string",
    )

    model = fit_extractor(labelled_df, boosting=BoostingConfig(trees=10))

    assert extract_main_texts([make_example(99)[0]], model) == [make_example(99)[1]]
    with pytest.raises(ValueError, match="no page"):
        fit_extractor(labelled_df.limit(0))


def test_handles_edge_case_pages(spark):
    paragraphs = [f"{prose(40, seed)}." for seed in range(5000)]
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS}</nav>", ""),
        (FIRST, FIRST),
        ("<div>" * 20_000 + f"<article><p>{FIRST}", FIRST),
        (
            f"<nav>{LINKS}</nav><article><p>{'<p>'.join(paragraphs)}</article>",
            "\n".join(paragraphs),
        ),
    ]
    rows = 2 * [(None, None, html) for html, _ in cases]

    extracted_df = extract_text(
        add_extra_columns(table(spark, rows, PAGES_SCHEMA), "text", "kept")
    )

    assert_same_rows(
        extracted_df, 2 * [(None, None, html, "kept", text) for html, text in cases]
    )
    assert extract_text(table(spark, [], PAGES_SCHEMA)).count() == 0
