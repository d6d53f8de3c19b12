"""Tests for HTML block splitting, the linear-chain CRF and main text extraction, using synthetic pages."""

import html
import random
import re
from itertools import compress, product

import pyarrow.parquet as pq
import pytest

from platbook.llm.crf import LinearChainCRF, fit_crf
from platbook.llm.html_blocks import described_blocks
from platbook.llm.main_text import extract_main_text, fit_extractor
from platbook.llm.queries import page_texts
from platbook.llm.starter_pages import generate_synthetic_pages
from tests.support import create_dataframe, collect_sorted_rows

FIRST_PARAGRAPH = (
    "The harbour was dredged last spring, and the larger ferries have called twice a day since then. "
    * 2
    + "Good."
)
SECOND_PARAGRAPH = "Traders on the quay say that the extra visitors have made up for the months of noise and mud."
ARTICLE_HTML = f"<h1>Harbour news</h1><p>{FIRST_PARAGRAPH}</p><h2>Trade</h2><p>{SECOND_PARAGRAPH}</p><ul><li>Boats</li><li>Fish</li></ul><p>End."
EXPECTED_TEXT = (
    f"Harbour news\n{FIRST_PARAGRAPH}\nTrade\n{SECOND_PARAGRAPH}\nBoats\nFish\nEnd."
)
NAV_LINKS_HTML = "<ul><li><a href=/>Home</a><li><a href=/a>About us</a><li><a href=/b>All the other news</a></ul>"
COMMENT_HTML = "<p>I have lived here for forty years and I have never seen so many people on the quay, to be honest.</p>"

LAYOUTS = [
    f"<header><h1>Daily Tide</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>"
    f"<section id=comments><h2>Comments</h2><article>{COMMENT_HTML * 6}</article></section></main>"
    f"<aside>{COMMENT_HTML}</aside><footer>{COMMENT_HTML}</footer>",
    f"<div class=cookieBanner>{COMMENT_HTML}</div><div id=menu>{NAV_LINKS_HTML}</div><div class='post tag-social'>{ARTICLE_HTML}</div>"
    f"<div class=comment-list><div class=content>{COMMENT_HTML}</div></div><div class=site-footer>Imprint</div>",
    f"<body class=sidebar-left><form><div class=nav>{NAV_LINKS_HTML}</div><div id=content>{ARTICLE_HTML}</div></form></body>",
    f"<div class=x1>{NAV_LINKS_HTML}</div><div class=x2>{ARTICLE_HTML}</div><div class=x3>{NAV_LINKS_HTML}&copy; Daily Tide</div>",
    f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>&copy; Daily Tide. All rights reserved.</table>",
    "<article>"
    + ARTICLE_HTML.replace(
        "<h2>",
        f"<div class=ad-slot>{COMMENT_HTML}</div><form>Sign up<input></form><h2>",
    ),
    f"<div role=navigation>{NAV_LINKS_HTML}</div><div role=main>{ARTICLE_HTML}</div><div role=complementary>{COMMENT_HTML}</div>",
    f"<nav>{NAV_LINKS_HTML}</nav>{ARTICLE_HTML}<footer>{COMMENT_HTML}</footer>",
    ARTICLE_HTML,
    f"<nav>{NAV_LINKS_HTML}</nav><article class='post comments-open'>{ARTICLE_HTML}</article><div id=comments>{COMMENT_HTML * 8}</div>",
    f"<div class=content-sidebar-wrap><main>{ARTICLE_HTML}</main><aside>{COMMENT_HTML}</aside></div><footer>{COMMENT_HTML * 12}",
    f"<div id=topmenu>{NAV_LINKS_HTML}</div><div id=maincontent>{ARTICLE_HTML}<div class=adbox>{COMMENT_HTML}</div></div>"
    f"<div id=usercomments>{COMMENT_HTML * 6}</div><div id=leftsidebar>{COMMENT_HTML}</div><div id=pagefooter>{COMMENT_HTML}</div>",
    f"<main><div>{ARTICLE_HTML}</div><section aria-label='Reader comments'>{COMMENT_HTML * 6}</section>"
    f"<div aria-label=Advertisement>{COMMENT_HTML}</div></main>",
    f"<div><div itemprop=articleBody>{ARTICLE_HTML}</div><div itemprop=comment>{COMMENT_HTML * 7}</div></div>",
    f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div><h3>12 Comments</h3>{COMMENT_HTML * 6}</div>",
    "<article>" + ARTICLE_HTML.replace("<p>", "<p class=margin-bottom>"),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(generate_synthetic_pages(spark))


def extract_texts(spark, model, pages):
    pages_df = create_dataframe(
        spark,
        "page_id long, html string, text int",
        [(n, page, 0) for n, page in enumerate(pages)],
    )
    return [
        text
        for _, text in collect_sorted_rows(
            extract_main_text(pages_df, model), "page_id", "text"
        )
    ]


@pytest.mark.parametrize(
    "markup, blocks",
    [
        ("<p>a<b>b</b> \n c<br>d&nbsp;e</p>", ["ab c d e"]),
        ("<p>&lt;p&gt; &amp;amp; &#233;&#x1F642; &copy AT&T", ["<p> &amp; é🙂 © AT&T"]),
        ("<div>a<p>b<p><b>c</div>d</p>e", ["a", "b", "c", "d", "e"]),
        (
            "<title>t</title><style>p{}</style><script>x='</p>'</script><!-- <p>c</p> --><p>a < b</p>",
            ["a < b"],
        ),
        (
            "<p title='a > b'>x<span hidden>y</span><button>z</button><div style='display: none'><p>h</div>",
            ["x"],
        ),
        ("\ufeff<![if x]><![bad[ ]]><?xml?><p>&nbsp;</p>text", ["text"]),
    ],
)
def test_markup_is_split_into_blocks(markup, blocks):
    assert described_blocks(markup)[0] == blocks


def test_viterbi_matches_brute_force():
    rng = random.Random(13)
    for length in [0, 1, 2, 3, 7] * 20:
        emissions = [rng.gauss(0, 1) for _ in range(length)]
        transitions = [[rng.gauss(0, 1) for _ in range(2)] for _ in range(2)]

        def score(labels):
            return sum(compress(emissions, labels)) + sum(
                transitions[a][b] for a, b in zip(labels, labels[1:])
            )

        crf = LinearChainCRF(
            {str(n): weight for n, weight in enumerate(emissions)}, transitions
        )
        decoded = crf.decode([str(n)] for n in range(length))
        assert tuple(decoded) == max(product([False, True], repeat=length), key=score)


def test_crf_learns_labels_determined_only_by_transitions():
    sequences = [[["on"], [], [], []], [["off"], [], [], []], []] * 30
    labels = [[True, False, True, False], [False, True, False, True], []] * 30
    assert (
        fit_crf(sequences, labels).decode([["off"], [], [], [], [], []])
        == [False, True] * 3
    )


def test_extracts_article_from_handwritten_layouts(spark, model):
    assert extract_texts(spark, model, LAYOUTS) == [EXPECTED_TEXT] * len(LAYOUTS)


def test_extracts_article_without_headline_from_boilerplate_like_wrapper(spark, model):
    body = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
    pages = [
        f"<div class='layout sidebar-right'><article>{body}</article><aside>{COMMENT_HTML}</aside></div>",
        f"<form><nav>{NAV_LINKS_HTML}</nav><main>{body}</main></form>",
        f"<article>{body}</article><div class=sidebar><article>{COMMENT_HTML * 9}</article></div>",
    ]
    assert extract_texts(spark, model, pages) == [
        f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    ] * len(pages)


@pytest.mark.parametrize(
    "name, inside, kept",
    [
        ("Social life", f"<p>{SECOND_PARAGRAPH}</p>", True),
        ("Legal status", f"<p>{SECOND_PARAGRAPH}</p>", True),
        ("Side effects", f"<p>{SECOND_PARAGRAPH}</p>", True),
        ("Related stories", NAV_LINKS_HTML, False),
        ("Subscribe today", f"{COMMENT_HTML}<form><input></form>", False),
        ("Newsletter", COMMENT_HTML, False),
        ("Your comments", COMMENT_HTML, False),
    ],
)
def test_distinguishes_content_from_boilerplate_when_section_id_matches_heading(
    spark, model, name, inside, kept
):
    page = f"<article>{ARTICLE_HTML}<section id={name.lower().replace(' ', '-')}><h2>{name}</h2>{inside}</section></article>"
    assert extract_texts(spark, model, [page]) == [
        EXPECTED_TEXT + f"\n{name}\n{SECOND_PARAGRAPH}" * kept
    ]


def test_accuracy_on_held_out_synthetic_pages(spark, model):
    pages_df = generate_synthetic_pages(spark, 300, seed=1).withColumnRenamed(
        "text", "truth"
    )
    rows = extract_main_text(pages_df, model).collect()
    line_sets = [
        (set(row.text.split("\n")), set(row.truth.split("\n"))) for row in rows
    ]
    assert sum(len(actual & expected) for actual, expected in line_sets) >= 0.95 * sum(
        len(actual | expected) for actual, expected in line_sets
    )


def test_handles_edge_case_pages(spark, model):
    long_page = "<article>" + f"<p>{SECOND_PARAGRAPH}</p>" * 15_000
    pages = [
        None,
        "",
        "<",
        f"<nav>{NAV_LINKS_HTML}</nav>",
        SECOND_PARAGRAPH,
        "<div>" * 20_000 + ARTICLE_HTML,
        long_page,
    ]
    texts = extract_texts(spark, model, pages)
    assert texts[:2] + texts[3:] == [
        "",
        "",
        "",
        SECOND_PARAGRAPH,
        EXPECTED_TEXT,
        "\n".join([SECOND_PARAGRAPH] * 15_000),
    ]
    assert extract_texts(spark, model, []) == []
    assert extract_texts(
        spark,
        fit_extractor(
            create_dataframe(spark, "html string, text string", [(None, "")])
        ),
        [ARTICLE_HTML],
    ) == [""]


def test_extracts_exact_article_text_from_sample_pages(spark, large_data):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<br?>", "", b)).split())
                    for b in blocks
                ),
            )
        )

    pages = pq.read_table(f"{large_data}/pages.parquet").to_pylist()
    expected = {page["page_id"]: extract_article(page["html"]) for page in pages}
    rows = page_texts(spark, large_data).collect()
    assert {row.page_id: row.text for row in rows} == expected
    assert all(row.n_chars == len(row.text) for row in rows)
