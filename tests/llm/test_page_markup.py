"""Main text on markup that is unusual but common. All pages are made up for the tests."""

import pytest

from panelkit.llm.page_text import extract_page_text

KEPT = "The words of the article."
PAGES = {
    "class that says what the page lacks": f'<body class="no-sidebar"><article><p>{KEPT}</p></article></body>',
    "class that says what the page has": f'<body><div class="page has-header"><article><p>{KEPT}</p></article></div></body>',
    "head without its end tag": f"<html><head><title>gone</title><body><p>{KEPT}</p></body></html>",
    "neither end of head nor start of body": f"<html><head><title>gone</title><p>{KEPT}",
    "form around the page": f"<body><form><input><article><p>{KEPT}</p></article><p>gone</p></form></body>",
    "form in the article": f"<article><p>{KEPT}</p><form><p>gone</p></form></article>",
    "paragraphs that are no text": f'<article><p class="comment">gone<p class="advert">gone</p><p>{KEPT}</p></article>',
    "inline elements that are no text": '<article><p>The <span class="ad">gone <span>gone</span> gone</span>words of the '
                                        '<a class="share">gone</a>article.</p></article>',
    "comments written as articles": f'<article><p>{KEPT}</p><div><article class="comment"><p>gone</p></article></div></article>',
    "compound class names": f'<main><div class="site-nav">gone</div><p>{KEPT}</p><div id="page_footer">gone</div></main>',
}


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(name, f"http://{i}.example/", html) for i, (name, html) in enumerate(PAGES.items())]
    pages = spark.createDataFrame(rows, "name string, url string, html string")
    return {r["name"]: r["text"] for r in extract_page_text(pages).collect()}


@pytest.mark.parametrize("name", PAGES)
def test_only_the_article_stays(texts, name):
    assert texts[name] == KEPT
