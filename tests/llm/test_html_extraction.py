import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from studyflow.llm import queries
from studyflow.llm.html_extraction import extract_main_text, extract_page_text
from tests.helpers import row_multiset, make_df
from tests.llm.corpus import table, with_conflicting_columns

# All page content is synthetic.
FIRST_PARAGRAPH = (
    "The ferry left the harbour at dawn, and it was not until noon that we saw land. "
    * 3
)
SECOND_PARAGRAPH = (
    "On the island there is one road, which leads from the pier to the lighthouse. " * 3
)
FIRST_PARAGRAPH, SECOND_PARAGRAPH = FIRST_PARAGRAPH.strip(), SECOND_PARAGRAPH.strip()
COMMENT_TEXT = (
    "I have been on that ferry as well and it was the best part of all of our trip. "
    * 3
)
MENU_HTML = "<ul><li><a href=/>Home</a><li><a href='/a>b'>Travel</a></ul>"
KEYWORDS = (
    "ferries islands lighthouses harbours beaches camping hiking cycling sailing diving"
)
ARTICLE_HTML = f"<h1>A trip</h1><p>{FIRST_PARAGRAPH}<p>Then rain.<h2>Ashore</h2><p>{SECOND_PARAGRAPH}</p><p>The end.</p>"
EXPECTED = (
    f"A trip\n{FIRST_PARAGRAPH}\nThen rain.\nAshore\n{SECOND_PARAGRAPH}\nThe end."
)
FRAGMENTS = "<p> </p> <a href> </a> <li> <td> </b> <b> <h1> </html> <article> <svg> <!-- < &# ' = x"


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><main><article>{ARTICLE_HTML}</article>"
        f"<aside>{COMMENT_TEXT}</aside></main><footer>{COMMENT_TEXT}</footer>",
        f"<div><div>Menu</div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div><p>{KEYWORDS}</p>{MENU_HTML}</div>"
        "<div>&copy; 2020 Nobody</div>",
        f"<body>{MENU_HTML}{ARTICLE_HTML}{MENU_HTML}<div>All rights reserved</div></body>",
        f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td>Buy now!<br>{MENU_HTML}</table>",
        f"<body class=has-sidebar><form><div id=cookieNotice>{COMMENT_TEXT}</div><div class=post>{ARTICLE_HTML}"
        f"</div><div class='sidebar left'>{COMMENT_TEXT}</div></form>",
        f"<article class='tag-social'>{ARTICLE_HTML}<div class=ad>{COMMENT_TEXT}</div><div><h3>Read on</h3>"
        f"{MENU_HTML}</div><form>{COMMENT_TEXT}</form></article><section id=comments>"
        f"{f'<article><p>{COMMENT_TEXT}</p></article>' * 9}</section>",
        ARTICLE_HTML.replace(
            "<h1>A trip</h1>", "<article><header><h1>A trip</h1><p>Today</p></header>"
        ),
        f"<title>T</title><script>'<p>{COMMENT_TEXT}'</script><STYLE>p{{}}</STYLE><!-- <p>{COMMENT_TEXT} -->"
        f"<div>{ARTICLE_HTML}<p hidden>{COMMENT_TEXT}</p><p style='display: none'>{COMMENT_TEXT}</p></div>",
        f"<div class=a>{COMMENT_TEXT}</div><div class=b>{ARTICLE_HTML}{MENU_HTML}</div><div class=c><p>So true!",
        f"<div id=page>{MENU_HTML}<div>{ARTICLE_HTML.replace('<h2>', '</div><div><h2>')}</div>{MENU_HTML}Imprint",
        f"<section>{ARTICLE_HTML.replace('<h2>', '</section><section><h2>')}</section><div>Imprint</div>",
    ],
    ids="semantic divs flat table wrapped comments header invisible neutral split sections".split(),
)
def test_extracts_only_article_text(page):
    assert extract_page_text(page) == EXPECTED


@pytest.mark.parametrize(
    "intruder",
    [
        f"<section><h2>2 Responses</h2>{f'<article><p>{COMMENT_TEXT}</p></article>' * 2}</section>",
        f"<article><p>{COMMENT_TEXT}</p></article>",
        f"</article><article><h3><a href=/next>Next</a></h3><p>{COMMENT_TEXT}</p>",
        f"<h3>Comments (9)</h3>{f'<div><h4>A reader</h4><p>{COMMENT_TEXT}</p></div>' * 9}",
        "<span class=ad>Buy <b>now</b></span> <ins class=promo>or never</ins>",
        "<div>Advertisement</div>",
        f"<aside><h1>Facts</h1><p>{COMMENT_TEXT}</p></aside>",
        "<header class=related-header><h2>More trips</h2></header>",
    ],
    ids="responses nested teaser comments inline label aside header".split(),
)
def test_removes_comments_teasers_and_ads_from_article(intruder):
    assert extract_page_text(f"<article>{ARTICLE_HTML}{intruder}</article>") == EXPECTED


def test_unmarked_comment_section_ends_at_container_end_or_next_heading():
    thread = f"<h2>Comments</h2>{f'<div><p>{COMMENT_TEXT}</p></div>' * 9}"
    for replacement in (f"<div>{thread}</div><h2>", f"{thread}<h2>"):
        assert (
            extract_page_text(
                f"{MENU_HTML}<div>{ARTICLE_HTML.replace('<h2>', replacement)}</div>"
            )
            == EXPECTED
        )
    assert (
        extract_page_text(f"<div>{ARTICLE_HTML}</div><div>{thread}</div>") == EXPECTED
    )


@pytest.mark.parametrize(
    "plain, dressed",
    [
        ("<h1>A trip</h1>", "<header><div><h1>A trip</h1></div><p>Today</p></header>"),
        (
            "<h1>A trip</h1>",
            f"<header><h2>A <i>trip</i></h2><nav><h2>Go</h2>{MENU_HTML}</nav></header>",
        ),
        ("<h2>Ashore</h2>", "<header><h2>Ashore</h2></header>"),
        ("<h2>Ashore</h2>", "<h2><a href=#ashore>Ashore</a></h2>"),
        ("<h2>Ashore</h2>", "<h2><span class=header>Ashore</span></h2>"),
        ("<h2>Ashore</h2>", "<table><tr class=header><th>Ashore</table>"),
        ("Then rain.", "<a href=/weather>Then rain</a>."),
        ("Then rain.", "Then <span class=related>rain</span>."),
    ],
)
def test_preserves_article_content_across_markup_variants(plain, dressed):
    assert (
        extract_page_text(f"<article>{ARTICLE_HTML.replace(plain, dressed)}</article>")
        == EXPECTED
    )


def test_keeps_prose_without_known_stop_words_and_drops_keyword_lists():
    prose = (
        "Паром вышел из гавани на рассвете, и только в полдень мы увидели землю. " * 3
    ).strip()
    page = (
        f"{MENU_HTML}<div><h1>Паром</h1><p>{prose}<p>Дождь.<p>{prose}</div>{MENU_HTML}"
    )
    assert extract_page_text(page) == f"Паром\n{prose}\nДождь.\n{prose}"
    assert (
        extract_page_text(f"{MENU_HTML}<div>{KEYWORDS} {KEYWORDS} {KEYWORDS}</div>")
        == ""
    )


def test_decodes_html_entities_and_collapses_whitespace():
    page = (
        "<article><p> a&amp;b <i>c</i>d\n\t&lt;e&gt; &#233;&#x1F600;<br>f < g<br> <br>h"
    )
    assert extract_page_text(page) == "a&b cd <e> é😀 f < g\nh"


@given(st.lists(st.sampled_from(FRAGMENTS.split()), max_size=30))
def test_normalises_whitespace_for_arbitrary_markup(fragments):
    text = extract_page_text(" ".join(fragments))
    assert not text or all(
        line == " ".join(line.split()) != "" for line in text.split("\n")
    )


def test_query_returns_full_article_text(spark, sample_folder):
    expected = []
    for row in table(sample_folder, "pages"):
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", row["html"])[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert row_multiset(queries.page_texts(spark, sample_folder)) == row_multiset(
        expected
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    nested_html = "<div><b>" * 30_000 + FIRST_PARAGRAPH + "<a x='" * 30_000
    rows = [
        (1, None),
        (2, ""),
        (3, MENU_HTML),
        (4, nested_html),
        (None, "<article>" + "<p>x" * 50_000),
    ]
    rows += [(5, f"<article>&#{'9' * 5000};")] * 2
    pages = with_conflicting_columns(make_df(spark, "page_id long, html string", rows))
    expected_texts = ["", "", "", FIRST_PARAGRAPH, "\n".join("x" * 50_000), "�", "�"]
    assert row_multiset(
        extract_main_text(pages), "page_id", "text", "n_chars"
    ) == row_multiset(
        [(page_id, text, len(text)) for (page_id, _), text in zip(rows, expected_texts)]
    )
    assert extract_main_text(pages.limit(0)).isEmpty()
