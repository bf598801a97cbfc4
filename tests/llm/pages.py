"""Synthetic HTML page templates modeled on common types of website.

``[+30]`` is a placeholder for 30 words of main content, and ``[-30]`` for 30 words of boilerplate.
"""

import re

from tests.llm.corpus import prose

_MENU = "<ul>" + '<li><a href="/x">[-2]</a></li>' * 5 + "</ul>"
_BLOG_COMMENT = """<li class="comment even"><article class="comment-body"><footer
    class="comment-meta">[-2] <a href="#c">[-3]</a></footer><div class="comment-content">
    <p>[-45]</p></div><div class="reply"><a href="#r">[-1]</a></div></article></li>"""
_CARD = '<div class="card"><a href="/s"><h3>[-8]</h3></a><p>[-22]</p></div>'

FULL_PAGE_TEMPLATES = {
    "blog": f"""<a class="skip-link" href="#content">[-3]</a><div id="page" class="site"><header
        id="masthead"><p class="site-title"><a href="/">[-2]</a></p><p>[-7]</p><nav>{_MENU}</nav>
        </header><div id="content"><main><article class="post-12 post hentry category-food">
        <header class="entry-header"><h1 class="entry-title">[+6]</h1></header>
        <div class="entry-content"><p>[+55]</p><figure><img src="a"><figcaption>[+9]</figcaption>
        </figure><h2>[+3]</h2><p>[+70]</p><ul><li>[+4]<li>[+6]<li>[+3]</ul><p>[+12]</p>
        <div class="sharedaddy sd-sharing"><h3>[-2]</h3>{_MENU}</div></div></article>
        <div id="comments"><h2>[-5]</h2><ol class="comment-list">{_BLOG_COMMENT * 6}</ol></div>
        </main><aside class="widget-area"><section class="widget"><h2>[-2]</h2><p>[-40]</p>
        </section></aside></div><footer>[-9]</footer></div>""",
    "manual": f"""<div class="related" role="navigation"><h3>[-1]</h3>{_MENU}</div>
        <div class="document"><div class="documentwrapper"><div class="body" role="main">
        <section id="http-basics"><h1>[+2]</h1><p>[+35]</p><section id="setting-a-cookie">
        <h2>[+3]</h2><p>[+28]</p><div class="highlight"><pre>[+14]</pre></div>
        <section id="header-fields"><h3>[+2]</h3><dl><dt>[+1]</dt><dd><p>[+16]</p></dd></dl>
        </section></section><section id="thread-safety"><h2>[+2]</h2><p>[+48]</p></section>
        </section></div></div><div class="sphinxsidebar" role="navigation"><h3>[-3]</h3>{_MENU}
        </div></div><div class="footer">&copy; [-12]</div>""",
    "paper": f"""<header>{_MENU}<form><label>[-1]</label><input></form></header><main><article>
        <h1>[+14]</h1><section id="abstract"><h2>[+1]</h2><p>[+150]</p></section>
        <section id="methods"><h2>[+1]</h2><p>[+90]</p><section id="informed-consent"><h3>[+2]</h3>
        <p>[+25]</p></section><table><caption>[+8]</caption><tr><th>[+1]<th>[+2]<tr><td>[+1]
        <td>[+1]</table></section><section id="discussion"><h2>[+1]</h2><p>[+120]</p><p>[+80]</p>
        </section></article><section class="recommended-articles"><h2>[-2]</h2>{_CARD * 3}
        </section></main><div role="dialog"><p>[-40]</p><button>[-1]</button></div>""",
    "news": f"""<div id="__app"><div class="css-1x"><div class="TopBar_root">{_MENU}</div>
        <div class="css-9k"><article><div class="css-2a"><h1>[+10]</h1><p>[+24]</p></div>
        <div class="css-7b"><div><p>[+38]</p></div><div><p>[+29]</p></div>
        <div class="AdSlot_wrapper"><span>[-1]</span></div><div><p>[+44]</p></div>
        <div><blockquote><p>[+18]</p></blockquote></div><div class="NewsletterPromo_box">
        <h3>[-4]</h3><p>[-19]</p></div><div><p>[+33]</p></div></div></article>
        <div class="css-3c"><h2>[-2]</h2>{_CARD * 6}</div></div></div></div>""",
    "components": f"""<app-root><app-header><h2>[-2]</h2>{_MENU}</app-header><app-story>
        <h1>[+5]</h1><p>[+64]</p><details><summary>[+5]</summary><p>[+30]</p></details>
        <p>[+41]</p></app-story><app-sidebar><p>[-35]</p></app-sidebar><app-comments>
        <p>[-50]</p><p>[-21]</p></app-comments><app-footer>[-10]</app-footer></app-root>""",
    "recipe": f"""<div id="header">[-4]{_MENU}</div><div id="main"><div class="recipe">
        <h1>[+4]</h1><p>[+42]</p><div class="ingredients"><h2>[+1]</h2><ul><li>[+3]<li>[+4]<li>[+2]
        <li>[+5]</ul></div><div class="method"><h2>[+1]</h2><ol><li>[+25]<li>[+31]<li>[+12]</ol>
        </div><div class="side-dishes"><h2>[+2]</h2><p>[+27]</p></div></div>
        <div id="user-comments"><div><b>[-1]</b><p>[-30]</p></div></div></div>
        <div id="right-rail"><h3>[-2]</h3><p>[-45]</p></div><div id="footer">[-14]</div>""",
}


def fill_page_template(template: str) -> tuple[str, list[str]]:
    """Fill the placeholders with random words and return the HTML and its main content blocks."""
    content_blocks = []

    def fill_placeholder(match: re.Match) -> str:
        text = prose(match.start(), int(match[2]))
        content_blocks.extend([text] * (match[1] == "+"))
        return text

    return re.sub(r"\[([+-])(\d+)\]", fill_placeholder, template), content_blocks
