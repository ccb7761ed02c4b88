"""Pages whose markup could swallow the article. All pages are made up for the tests."""

import pytest

from specklepair.llm.extraction import page_text


@pytest.mark.parametrize("page, text", [
    ("<p>Before</p><script>for(i=0;i<n;i++){f(i)}</script><p>After</p>", "Before\nAfter"),
    ("<script>if(a<b){}</SCRIPT ><p>After</p>", "After"),
    ("<style>p<b{}</style><p>One</p><textarea><p></textarea><p>Two</p>", "One\nTwo"),
    ("<body><form action=x><h1>Head</h1><p>Some long text here</p><button>go</button></form></body>",
     "Head\nSome long text here"),
    ("<body><p>A long enough article text</p><form><label>search</label></form></body>", "A long enough article text"),
    ("<p>Let <math><mi>x</mi></math> be</p>", "Let x be"),
    ("<body><header>Site</header><article><header class=entry-header><h1>Title</h1></header><p>Text text</p></article>",
     "Title\nText text"),
    ("<div>" * 5000 + "deep text" + "</div>" * 5000, "deep text"),
    ("<script>x<y", ""), (None, ""),
])
def test_the_article_is_kept(page, text):
    assert page_text(page, None) == text
