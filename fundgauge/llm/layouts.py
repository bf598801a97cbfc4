"""Synthetic pages with labelled main text, for training the extractor without annotated data.

Each seed generates a different site layout: semantic tags, named divs, generic divs or a table.
Common boilerplate appears around and inside an article of varying length, with optional sections.
"""

from random import Random

from fundgauge.llm.dom import (
    COMMON_WORDS,
    LABEL_ATTRIBUTE,
    LAYOUT_WORDS,
    WORDS_BY_FLAG,
    NodeFlag,
)

_NEUTRAL_NAMES = (
    "block box c1 col container grid inner item page row unit wrap wrapper x7".split()
)
# Class names that contain boilerplate keywords but appear on wrappers and articles.
_MISLEADING_NAMES = (
    "has-sidebar",
    "with-ads",
    "nav-closed",
    "comments-open",
    "tag-social",
)
_FLAGGED_WORDS = " ".join(WORDS_BY_FLAG.values()).split()
_SECTION_TAGS = {"section": 9, "div": 5, "": 3, "details": 1, "article": 1}
_SEMANTIC_TAGS = {
    NodeFlag.HEADER_WORD: "header",
    NodeFlag.FOOTER_WORD: "footer",
    NodeFlag.MENU_WORD: "nav",
    NodeFlag.SIDEBAR_WORD: "aside",
}


def labelled_page(seed: int) -> str:
    """Generate the HTML page for ``seed``, marking main-text elements with ``LABEL_ATTRIBUTE``."""
    return _SiteGenerator(seed).page()


class _SiteGenerator(Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self.style = self.choices(("semantic", "named", "bare"), (8, 7, 5))[0]
        self.paragraph_words = self.choice((4, 15, 40, 40, 90, 200))
        self.paragraph_tag = self.choices(("p", "div"), (6, 1))[0]
        self.section_tag = self.choices(list(_SECTION_TAGS), _SECTION_TAGS.values())[0]
        self.section_attribute = self.choices(("id", "class", ""), (6, 2, 3))[0]
        self.top_level = self.choices((1, 2), (1, 9))[0]
        self.links_headings = self.section_tag != "article" and self.chance(0.12)
        self.wraps_blocks = self.chance(0.08)
        self.in_article = False
        self.entry_tag = self.choice(("article", "div", "div", "li"))

    def page(self) -> str:
        top = self.some(
            (0.3, self.notice), (0.6, self.header), (0.8, self.menu), (0.4, self.advert)
        )
        below = self.some(
            (0.2, self.advert), (0.3, self.sidebar), (0.45, self.comments)
        )
        middle = (
            self.some((0.15, self.menu))
            + self.article()
            + below
            + self.some((0.2, self.form))
        )
        if self.chance(0.5):
            middle = self.content_box(middle, "main")
        columns = [middle, self.some((0.5, self.sidebar), (0.15, self.menu))]
        self.shuffle(columns)
        if self.style != "semantic" and self.chance(0.2):
            columns = [
                "<table><tr>",
                *(f"<td>{cell}</td>" for cell in columns),
                "</tr></table>",
            ]
        bottom = self.some((0.15, self.advert), (0.85, self.footer), (0.2, self.notice))
        body = top + self.wrapped("".join(columns)) + bottom
        if self.chance(0.05):
            body = self.story()
        if self.chance(0.06):
            body = f'<div class="{self.choice(_MISLEADING_NAMES)}">{body}</div>'
        return f"<form>{body}</form>" if self.chance(0.02) else self.wrapped(body)

    def article(self) -> str:
        if self.chance(0.1):
            return self.story()
        story = self.story()
        classes = self.sample(_MISLEADING_NAMES, self.choices((0, 1, 3), (30, 1, 1))[0])
        tag = self.choice(("article", "main"))
        article = self.content_box(story, tag, *(classes if "<h1" in story else ()))
        if self.chance(0.08):
            continuation = "".join(self.story_block() for _ in range(self.count(4)))
            article += self.advert() + self.content_box(continuation, "article")
        if self.style == "semantic":
            return (
                self.some((0.05, self.blurb)) + article + self.some((0.15, self.blurb))
            )
        return article

    def blurb(self) -> str:
        """Generate non-article prose, such as an author bio, identifiable only by its position."""
        tag = self.choice(("section", "div"))
        paragraphs = "".join(
            f"<p>{self.words(50)}</p>" for _ in range(self.count(1, 3))
        )
        return f"<{tag}>{self.some((0.8, self.heading))}{paragraphs}</{tag}>"

    def story(self) -> str:
        title = self.main_text("h1" if self.chance(0.85) else "h2", 7) * self.chance(
            0.85
        )
        if title and self.style != "bare" and self.chance(0.15):
            title = self.box(NodeFlag.HEADER_WORD, title)
        blocks = [self.story_block() for _ in range(self.count(4, 40))]
        if self.chance(0.1):
            lines = "<br><br>".join(self.words(self.paragraph_words) for _ in blocks)
            if self.chance(0.5):
                return f"<div {LABEL_ATTRIBUTE}>{title}{lines}</div>"
            blocks = [f"<div {LABEL_ATTRIBUTE}>{lines}</div>"]
        if self.chance(0.4):
            blocks = blocks * self.chance(0.85) + [
                self.section() for _ in range(self.count(2, 6))
            ]
        # Inside an article, only a class, id or tag distinguishes boilerplate prose from main text.
        self.in_article = True
        if self.style != "bare":
            for boilerplate in (
                self.advert,
                self.sidebar,
                self.notice,
                self.menu,
                self.form,
            ):
                blocks.insert(
                    self.randint(0, len(blocks)), self.some((0.12, boilerplate))
                )
        if self.chance(0.08):
            blocks = [
                f"<section>{''.join(part)}</section>"
                for part in (blocks[:3], blocks[3:])
            ]
        body = (
            self.content_box("".join(blocks), "div")
            if self.chance(0.3)
            else "".join(blocks)
        )
        trailer = self.some((0.15, self.footer)) * (self.style != "bare")
        trailer += self.some((0.15, self.comments))
        self.in_article = False
        return title + body + trailer

    def section(self, depth: int = 0) -> str:
        """Generate a heading and its body. The id or class may contain boilerplate keywords."""
        tag = self.section_tag
        attr = self.topic(from_heading=True)
        blocks = "".join(self.story_block() for _ in range(self.count(2, 6)))
        if not depth and self.chance(0.1):
            blocks += "".join(self.section(1) for _ in range(self.count(2, 3)))
        heading_tag = "summary" if tag == "details" else f"h{self.top_level + depth}"
        heading_attr, attr = (attr, "") if not tag or self.chance(0.15) else ("", attr)
        heading = self.main_text(heading_tag, 3, heading_attr, self.links_headings)
        if tag == "section" and self.chance(0.06):
            heading = f"<header>{heading}</header>"
        if self.chance(0.1):
            blocks = self.content_box(blocks, "div")
        return f"<{tag} {attr}>{heading}{blocks}</{tag}>" if tag else heading + blocks

    def topic(self, from_heading: bool = False) -> str:
        words = ["topic"] * self.count(1, 4)
        is_anchor = from_heading and self.section_attribute == "id"
        if is_anchor and self.section_tag != "div" and self.chance(0.25):
            words = [
                self.choice(COMMON_WORDS),
                *self.sample(LAYOUT_WORDS, self.chance(0.2)),
            ]
        elif self.chance(0.6):
            use_flagged = is_anchor and self.chance(0.4)
            words.append(self.choice(_FLAGGED_WORDS if use_flagged else COMMON_WORDS))
        return f'{self.section_attribute}="{"-".join(words)}"' * bool(
            self.section_attribute
        )

    def story_block(self) -> str:
        block = self.bare_block()
        return f"<div>{block}</div>" if self.wraps_blocks else block

    def bare_block(self) -> str:
        weights = {
            "text": 60,
            "heading": 4,
            "list": 3,
            "steps": 1,
            "terms": 1,
            "quote": 3,
        }
        weights |= {
            "figure": 2,
            "code": 2,
            "table": 2,
            "group": 2,
            "link": 1,
            "outline": 1,
        }
        text = self.main_text
        items = range(self.count(2, 8))
        match self.choices(list(weights), weights.values())[0]:
            case "heading":
                return text("h2", 5)
            case "list":
                num_words = self.choice((2, 9, 20))
                return f"<ul>{''.join(text('li', num_words) for _ in (*items, 0))}</ul>"
            case "link":
                return text("p", self.paragraph_words) + text("p", 5, linked=True)
            case "outline":
                sublist = f"<ul>{text('li', 8) * self.count(2, 4)}</ul>"
                return f"<ul>{''.join(text('li', 3).replace('</li>', sublist) for _ in items)}</ul>"
            case "steps":
                title_tag = self.choice(("h3", "p"))
                tag = self.choice(("li", "div", "section"))
                steps = "".join(
                    f"<{tag}>{text(title_tag, 5)}{text('p', 35)}</{tag}>"
                    for _ in (*items, 0)
                )
                return f"<ol>{steps}</ol>" if tag == "li" else steps
            case "terms":
                return (
                    f"<dl>{''.join(text('dt', 2) + text('dd', 15) for _ in items)}</dl>"
                )
            case "quote":
                return f"<blockquote>{text('p', 25) * self.count(1, 3)}</blockquote>"
            case "figure":
                return f"<figure {self.topic()}><img>{text('figcaption', 10)}</figure>"
            case "code":
                return text("pre", 20)
            case "table":
                key_cell = text("td", 2, linked=self.chance(0.25))
                row = f"<tr>{key_cell}{text('td', 3) * self.count(1, 4)}</tr>"
                return f"<table>{text('caption', 5) * self.chance(0.3)}{row * len(items)}</table>"
            case "group":
                paragraphs = "".join(text("p", self.paragraph_words) for _ in items)
                return f"<div {self.topic() * self.chance(0.3)}>{paragraphs}</div>"
        return text(
            self.paragraph_tag, self.paragraph_words, self.topic() * self.chance(0.02)
        )

    def header(self) -> str:
        site_name = self.choice(("<h1>{}</h1>", "<div>{}</div>", "{}")).format(
            self.link_or_words(2)
        )
        return self.box(
            NodeFlag.HEADER_WORD,
            site_name + self.some((0.4, self.line), (0.4, self.menu)),
        )

    def menu(self) -> str:
        if self.chance(0.15):
            return f"<div>{self.some((0.3, self.heading))}{self.links()}</div>"
        return self.box(
            NodeFlag.MENU_WORD, self.words(2) * self.chance(0.2) + self.links()
        )

    def advert(self) -> str:
        return self.box(NodeFlag.ADVERT_WORD, self.line() + self.some((0.2, self.line)))

    def notice(self) -> str:
        return self.box(
            NodeFlag.NOTICE_WORD,
            self.line(22) + "<button>xx</button>" * self.chance(0.5),
        )

    def sidebar(self) -> str:
        parts = self.some(
            (0.5, self.heading), (0.4, lambda: self.line(35)), (0.7, self.links)
        )
        if self.chance(0.25):
            parts += "".join(
                self.entry(f"<h3>{self.link(6)}</h3>") for _ in range(self.count(2))
            )
        return self.box(NodeFlag.SIDEBAR_WORD, parts or self.line(30))

    def comments(self) -> str:
        has_byline = self.chance(0.8) or (self.in_article and self.style == "bare")
        byline_fn = (
            self.heading
            if self.style != "bare" and self.chance(0.15)
            else self.signature
        )
        entries = [self.entry(byline_fn() * has_byline) for _ in range(self.count(3))]
        is_recognisable = (
            has_byline
            and byline_fn != self.heading
            and len(entries) > 1
            and self.entry_tag != "li"
        )
        if is_recognisable and self.chance(0.5 if self.entry_tag == "article" else 0.2):
            tag = self.choice(("div", "section")) if self.style == "semantic" else "div"
            return f"<{tag}>{self.some((0.6, self.heading))}{''.join(entries)}</{tag}>"
        if self.style != "bare" and self.chance(0.2):
            entries = [f"<p>{self.words(50)}</p>" for _ in entries]
        elif self.style != "bare" and self.chance(0.4):
            entries = [self.box(NodeFlag.COMMENT_WORD, entry) for entry in entries]
            if self.chance(0.4):
                return self.wrapped("".join(entries))
        return self.box(
            NodeFlag.COMMENT_WORD, self.some((0.6, self.heading)) + "".join(entries)
        )

    def signature(self) -> str:
        in_footer = (
            self.entry_tag == "article"
            and self.style == "semantic"
            and self.chance(0.5)
        )
        return f"<footer>{self.line(2)}</footer>" if in_footer else self.line(2)

    def form(self) -> str:
        fields = (
            f"<label>{self.words(2)}</label><input><button>{self.words(1)}</button>"
        )
        return (
            f"<form>{self.some((0.3, self.heading), (0.5, self.line))}{fields}</form>"
        )

    def footer(self) -> str:
        last_line = self.line(prefix="&copy; " * self.chance(0.6))
        return self.box(
            NodeFlag.FOOTER_WORD,
            self.some((0.4, self.links), (0.2, self.line)) + last_line,
        )

    def entry(self, header: str) -> str:
        tag = self.entry_tag
        text = self.line(self.choice((12, 40, 90)))
        return f"<{tag}>{header}{self.content_box(text, 'div') if self.chance(0.3) else text}</{tag}>"

    def box(self, flag: NodeFlag, inner: str) -> str:
        """Wrap ``inner`` in a boilerplate element that follows the site's markup style."""
        inner = self.wrapped(inner)
        if self.style == "semantic" and flag in _SEMANTIC_TAGS and self.chance(0.8):
            return f"<{_SEMANTIC_TAGS[flag]}>{inner}</{_SEMANTIC_TAGS[flag]}>"
        if self.style == "bare" or not (self.in_article or self.chance(0.88)):
            return f'<div class="{self.choice(_NEUTRAL_NAMES)}">{inner}</div>'
        suffixes = (
            [],
            ["post"],
            [self.choice(LAYOUT_WORDS)],
            ["brand"],
            ["brand", "box"],
        )
        words = [
            self.choice(WORDS_BY_FLAG[flag].split()),
            *self.choices(suffixes, (12, 2, 4, 2, 1))[0],
        ]
        # Inside an article, a link-free <section> named with a common word counts as main text.
        is_topic = self.in_article and words[0] in COMMON_WORDS and "<a " not in inner
        tag = (
            "section"
            if self.style == "semantic" and not is_topic and self.chance(0.3)
            else "div"
        )
        if "<" not in inner and self.chance(0.5):
            tag = "p"
        return f'<{tag} {self.choice(("class", "class", "id"))}="{"-".join(words)}">{inner}</{tag}>'

    def content_box(self, inner: str, semantic_tag: str, *extra_classes: str) -> str:
        tag = semantic_tag if self.style == "semantic" else "div"
        is_named = self.chance({"semantic": 0.3, "named": 0.85, "bare": 0}[self.style])
        class_name = self.choice(
            WORDS_BY_FLAG[NodeFlag.CONTENT_WORD].split() if is_named else _NEUTRAL_NAMES
        )
        return (
            f'<{tag} class="{" ".join((class_name, *extra_classes))}">{inner}</{tag}>'
        )

    def wrapped(self, inner: str) -> str:
        return self.wrapped(f"<div>{inner}</div>") if self.chance(0.2) else inner

    def main_text(
        self, tag: str, num_words: int, attr: str = "", linked: bool = False
    ) -> str:
        link = self.link(self.choice((2, 2, 6))) * self.chance(
            0.15 if num_words > 8 else 0.02
        )
        text = f"{self.words(num_words)} {link}{'©' * self.chance(0.02)}"
        return f"<{tag} {attr} {LABEL_ATTRIBUTE}>{self.link(num_words) if linked else text}</{tag}>"

    def heading(self) -> str:
        return f"<h3>{self.words(2)}</h3>"

    def line(self, num_words: int = 11, prefix: str = "") -> str:
        text = f"{prefix}{self.link_or_words(num_words)} {self.link(2) * self.chance(0.25)}"
        return self.choice(("{}", "<p>{}</p>", "<p>{}</p>", "<div>{}</div>")).format(
            text
        )

    def links(self) -> str:
        num_words = self.choice((1, 2, 6))
        links = [self.link(num_words) for _ in range(1 + self.count(2, 7))]
        if self.chance(0.3):
            return " | ".join(links)
        return f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>"

    def link_or_words(self, num_words: int) -> str:
        return self.link(num_words) if self.chance(0.15) else self.words(num_words)

    def link(self, num_words: int) -> str:
        return f'<a href="/">{self.words(num_words)}</a>'

    def words(self, median: int) -> str:
        return "xxxxx " * self.count(median, 5_000)

    def count(self, median: int, max_count: int = 12) -> int:
        return min(max_count, max(1, round(median * self.lognormvariate(0, 0.8))))

    def chance(self, probability: float) -> bool:
        return self.random() < probability

    def some(self, *parts) -> str:
        """Render each ``(probability, render)`` part with its probability and join the results."""
        return "".join(
            render() for probability, render in parts if self.chance(probability)
        )
