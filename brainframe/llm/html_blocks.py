"""Web pages as text blocks, and made-up labelled pages to learn from."""

from __future__ import annotations

import random
import re
from dataclasses import dataclass
from html.parser import HTMLParser

# Elements that begin a new block of text.
BLOCK_TAGS = frozenset("""address article aside blockquote body button caption center dd details dialog div dl dt
fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre
section select summary table tbody td tfoot th thead title tr ul""".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN_TAGS = frozenset("""script style template noscript title head iframe object svg textarea select annotation
annotation-xml""".split())
# Any other element ends a head that is still open.
HEAD_TAGS = frozenset("base basefont bgsound link meta noframes noscript script style template title head html".split())
# A new element of the first kind ends an open one of the second kind, up to the third.
CLOSED_BY = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
             "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr"}), "th": ({"td", "th"}, {"tr"}),
             "option": ({"option"}, {"select"}), "body": ({"head"}, {"html"})}
NAME_WORD = re.compile(r"[a-z]+")


@dataclass
class Block:
    """Text between two block boundaries, with the elements around it."""

    text: str
    tags: tuple[str, ...]
    names: frozenset[str]  # words of the class, id and role attributes around the text
    linked: int  # characters inside links


class _Reader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, frozenset[str]]] = []
        self.parts: list[str] = []
        self.linked = 0
        self.hidden = 0
        self.links = 0

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            names = frozenset().union(*(names for _, names in self.open))
            self.blocks.append(Block(text, tuple(tag for tag, _ in self.open), names, self.linked))
        self.parts, self.linked = [], 0

    def close_down_to(self, place: int) -> None:
        for tag, _ in self.open[place:]:
            self.hidden -= tag in HIDDEN_TAGS
            self.links -= tag == "a"
        del self.open[place:]

    def end_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self.close_down_to(len(self.open) - 1)

    def in_picture(self) -> bool:
        """Inside a picture or formula, where elements follow rules of their own."""
        return any(name in ("svg", "math") for name, _ in self.open)

    def is_block(self, tag: str) -> bool:
        # A picture may have a title too, which does not end the text around it.
        return tag in BLOCK_TAGS and not (tag == "title" and self.in_picture())

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD_TAGS:
            self.end_head()
        if self.is_block(tag):
            self.flush()
            closes, within = CLOSED_BY.get(tag, ({"p"}, {"td", "th", "button"}))
            for place in range(len(self.open) - 1, -1, -1):
                if self.open[place][0] in within:
                    break
                if self.open[place][0] in closes:
                    self.close_down_to(place)
                    break
        if tag in VOID_TAGS:
            # A wbr only marks where a word may be broken.
            self.parts.append("" if tag == "wbr" else " ")
            return
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        self.open.append((tag, frozenset(NAME_WORD.findall(names.lower()))))
        self.hidden += tag in HIDDEN_TAGS
        self.links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        # A slash closes pictures, formulas and what is in them; other elements ignore it.
        if tag not in VOID_TAGS and self.in_picture():
            self.close_down_to(len(self.open) - 1)

    def handle_endtag(self, tag: str) -> None:
        if self.is_block(tag):
            self.flush()
        for place in range(len(self.open) - 1, -1, -1):
            if self.open[place][0] == tag:
                self.close_down_to(place)
                break
            if self.open[place][0] in BLOCK_TAGS and tag not in BLOCK_TAGS:
                break

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.end_head()
        if not self.hidden:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)


def read_blocks(html: str | None) -> list[Block]:
    """The visible text blocks of a whole page in page order; broken markup is read as far as it goes."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    reader.flush()
    return reader.blocks


# Where the main text of a page stands, and what stands around or inside it. The words in
# attributes are those in common use on the web.
MAIN_WRAPPERS = ["<article>", "<main>", '<div id="content">', '<div class="post-body">', '<div class="entry-content">',
                 '<section class="article-text">', '<div role="main">', '<div class="story">', "<div>", "<td>",
                 '<main id="main"><article class="post">', '<div id="page"><div class="main-content">']
LINKED_PARTS = ["<nav>", '<div class="menu">', '<ul class="nav">', '<div id="navigation">', '<div class="navbar">',
                '<div class="breadcrumb">', '<div class="sidebar">', "<aside>", '<div id="sidebar">', "<header>",
                '<div class="related">', '<div class="related-posts links">', '<div class="tags">', '<div class="share social">',
                '<div class="pagination">', "<footer>", '<div id="footer">', '<div role="navigation">',
                '<aside class="widget recommended">', '<div class="toc">', '<div id="header">']
PROSE_PARTS = ['<div class="ad">', '<div class="ads">', '<div class="advert">', '<div class="advertisement">',
               '<div class="sponsored promo">', '<div id="banner">', '<aside class="promo">', "<aside>",
               '<div class="cookie-notice">', '<div class="cookie-banner consent">', '<div class="notice">',
               '<div role="alert">', '<div class="popup modal">', '<div class="newsletter subscribe">', "<footer>",
               '<div class="footer copyright">', "<header>", '<div class="header site-title">',
               '<div class="disclaimer legal">', '<div class="sidebar">', '<div role="complementary">',
               '<div class="privacy gdpr notification">', '<div role="contentinfo">', '<div role="banner">',
               '<div class="author-bio">', '<div class="paywall signup">', '<dialog>']
COMMENT_PARTS = ['<div class="comments">', '<section id="comments">', '<div class="comment-list">',
                 '<div class="responses replies">', '<ol class="commentlist">', '<div id="disqus" class="discussion">',
                 '<section class="reader-comments">', '<div class="comment">', '<div class="reviews feedback">']
FORM_PARTS = ["<form>", '<form class="search">', '<form id="login">', '<div class="subscribe"><form>']
MARK = "\ue000"  # stands before main text while a labelled page is being read


def labelled_pages(count: int, seed: int) -> list[tuple[list[Block], list[bool]]]:
    """Made-up pages of many layouts: their blocks, and for each block whether it is main text."""
    rng = random.Random(seed)

    def words(low: int, high: int) -> str:
        return " ".join("".join(rng.choices("abcdefghilmnoprstuvw", k=rng.randint(2, 9)))
                        for _ in range(rng.randint(low, high)))

    def sentence() -> str:
        low, high = rng.choice([(1, 3), (3, 12), (8, 60), (40, 200)])
        text = words(low, high)
        text = text.upper() if rng.random() < 0.1 else text.capitalize()
        return text + rng.choice([".", ".", ".", "!", "?", ""])

    def wrap(opening: str, inside: str) -> str:
        closing = "".join(f"</{tag}>" for tag in reversed(re.findall(r"<(\w+)", opening)))
        return opening + inside + closing

    def linked() -> str:
        items = [f'<a href="/">{words(1, 4)}</a>' for _ in range(rng.randint(2, 7))]
        inside = rng.choice([" ".join(items), "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>"])
        return wrap(rng.choice(LINKED_PARTS), rng.choice(["", f"<h3>{words(1, 3)}</h3>"]) + inside)

    def prose(parts: list[str], most: int) -> str:
        tag = rng.choice(["p", "div", "li", "span", "h4"])
        return wrap(rng.choice(parts), "".join(f"<{tag}>{sentence()}</{tag}>" for _ in range(rng.randint(1, most))))

    def form() -> str:
        return wrap(rng.choice(FORM_PARTS), f"<label>{words(1, 4)}</label><input><button>{words(1, 2)}</button>")

    def other() -> str:
        return rng.choice([linked, linked, lambda: prose(PROSE_PARTS, 2), lambda: prose(PROSE_PARTS, 2), form])()

    def main_block() -> str:
        text = MARK + sentence()
        if rng.random() < 0.15:
            text += f' <a href="/">{words(1, 3)}</a> ' + words(0, 5)
        kind = rng.choices(["p", "h2", "li", "blockquote", "pre", "td", "b"], [20, 2, 2, 1, 1, 1, 2])[0]
        return {"li": f"<ul><li>{text}</li></ul>", "td": f"<table><tr><td>{text}</td></tr></table>",
                "b": f"<p><b>{text}</b></p>"}.get(kind, f"<{kind}>{text}</{kind}>")

    pages = []
    for _ in range(count):
        inside = [f"<h1>{MARK}{words(2, 10)}</h1>"] if rng.random() < 0.9 else []
        for _ in range(rng.choice([1, 2, 4, 8, 15])):
            inside.append(main_block())
            if rng.random() < 0.08:
                inside.append(other())
        if rng.random() < 0.2:
            inside.append(prose(COMMENT_PARTS, 5))
        before, after = ([other() for _ in range(rng.randint(0, 4))] for _ in range(2))
        if rng.random() < 0.4:
            after.insert(0, prose(COMMENT_PARTS, 5))
        blocks = read_blocks("<body>" + "".join([*before, wrap(rng.choice(MAIN_WRAPPERS), "".join(inside)), *after]))
        labels = [MARK in block.text for block in blocks]
        for block in blocks:
            block.text = block.text.replace(MARK, "")
        pages.append((blocks, labels))
    return pages
