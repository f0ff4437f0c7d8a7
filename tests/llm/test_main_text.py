"""What counts as a page's text, on markup made up for the test."""

from __future__ import annotations

import pytest

from regflow.llm.main_text import main_text


@pytest.mark.parametrize(
    "html, text",
    [
        ('<article title="a hidden gem"><p>T</p></article>', "T"),
        ('<article class="post category-social"><p>T</p></article>', "T"),
        ('<article><div class="flex hidden md:block">T</div></article>', "T"),
        ('<article><div data-id="menu">T</div></article>', "T"),
        ('<article><div class="entry-header"><h1>T</h1></div></article>', "T"),
        ("<article><p>a <math><mi>x</mi></math></p></article>", "a x"),
        ('<article><p>T</p><div class="share">S</div><p hidden>H</p><p style="display: none">N</p><div id=comments>C</div></article>', "T"),
        ("<nav>N</nav><p>T &amp;\n <b>b</b></p><script>x</script><p>U</p>", "T & b\n\nU"),
        ("", ""),
        (None, ""),
    ],
)
def test_text_of_markup(html, text):
    assert main_text(html, set()) == text
