"""Main text of pages with and without content tags; all pages are made up for the tests."""

from __future__ import annotations

import pytest

from rxwatch.llm.main_text import main_text

LONG = "The harbour was closed for a week, and nobody knew why; ships waited outside, in the fog."
MORE = "Later, the fog lifted, the ships came in, and the town went back to its work, as ever."
COMMENT = "I was there, and I saw it all, every ship, every sail; it was quite a sight, believe me, really."


@pytest.mark.parametrize("body", [
    "<div>Home</div><div>Log in</div><div><h1>Fog</h1><p>{a}</p><p>{b}</p></div><div>Copyright 2020 Us</div>",
    "<div><div>Home</div><div>Log in</div><div><h1>Fog</h1><p>{a}</p><p>{b}</p></div><div>Copyright 2020 Us</div></div>",
    "<div>Home</div><div>Log in</div><h1>Fog</h1><p>{a}</p><p>{b}</p><div>Copyright 2020 Us</div>",
    "<ul><li>Home</li><li>Log in</li></ul><div><h1>Fog</h1><div><p>{a}</p></div><div><p>{b}</p></div></div><div>Copyright 2020 Us</div>",
    "<div>Home</div><article class='post'><h1>Fog</h1><p>{a}</p><p>{b}</p></article><article class='comment'><p>{c}</p></article>",
    "<main><article><h1>Fog</h1><p>{a}</p><p>{b}</p><article class='comment'><p>{c}</p></article></article></main>",
    "<main><h1>Fog</h1><p>{a}</p><p>{b}</p><div class='comment-list'><p>{c}</p></div></main><footer>{c}</footer>",
    "<div class='social-share'>{c}</div><main><h1>Fog</h1><p>{a}</p><p>{b}</p></main>",
])
def test_only_the_article_is_left(body):
    html = f"<html><head><title>t</title></head><body>{body.format(a=LONG, b=MORE, c=COMMENT)}</body></html>"
    assert main_text(html) == f"Fog {LONG} {MORE}"


def test_nothing_of_the_article_is_dropped():
    inner = f"<h1>Fog</h1><p>{LONG}</p><p class='market-share'>Up 3%</p><table><tr><td>1</td><td>2</td></tr></table><ul><li>a</li></ul><p>{MORE}</p>"
    want = f"Fog {LONG} Up 3% 1 2 a {MORE}"
    for body in (f"<main>{inner}</main>", f"<div>Home</div><div>{inner}</div><div>Imprint</div>", f"<div>Home</div>{inner}<div>Imprint</div>",
                 f"<article>{inner}</article>", f"<div class='no-sidebar'><div>Home</div><div id='text'>{inner}</div></div>"):
        assert main_text(f"<body>{body}</body>") == want


def test_a_page_of_one_block():
    assert main_text(f"<body><p>{LONG}</p></body>") == main_text(LONG) == main_text(f"<article class='comment'>{LONG}</article>") == LONG
