"""Main text of web pages by a recurrent labeller of their blocks.

A page is read as its sequence of leaf blocks: runs of text that no block-level tag interrupts.
Each block is a vector of hashed words from the tags, classes and ids above it, hashed words of
its text and a few measures. A bidirectional LSTM reads the whole sequence, so that a block's
role depends on what stands before and after it, and names a role for every block; those
of the article are the main text.

The network is trained in numpy on pages composed here: known parts in many markups, with and
without telling names. Nothing is learned from the pages that are extracted.
"""

from __future__ import annotations

import functools
import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLES = ["article", "menu", "header", "footer", "sidebar", "notice", "advert", "form", "comments"]
#: Hashed words of the path and of the text, and measures.
PATH, WORDS, MEASURES = 512, 256, 5
UNITS = 16
PAGES, STEPS, BATCH = 3000, 350, 32
DECAY = 0.05
#: Blocks that are labelled at once, and the most pages among them.
BESIDE, PAGES_BESIDE = 40_000, 256
#: Blocks whose vectors are held at once, and pages and characters that are read at once.
VECTORS = 2000
PAGES_READ, CHARS_READ = 500, 8_000_000

TOKEN = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>?", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements whose content is no text, and elements that hold nothing.
SILENT = {"script", "style", "title", "noscript", "template", "svg", "iframe", "object", "canvas", "audio", "video",
          "annotation", "annotation-xml"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that do not interrupt a block.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "label", "mark", "q", "ruby", "rt", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
          "math", "maction", "menclose", "merror", "mfrac", "mi", "mmultiscripts", "mn", "mo", "mover", "mpadded", "mphantom", "mprescripts",
          "mroot", "mrow", "ms", "msqrt", "mstyle", "msub", "msubsup", "msup", "mtable", "mtext", "munder", "munderover", "none", "semantics"}
#: Within a block these part words: line breaks, the cells of a row, and space and cells in formulas.
PARTING = {"br", "td", "th", "hr", "mspace", "mtd", "mtr"}
#: Silent elements that a slash at the end of their tag closes; in those of HTML itself it means nothing.
FOREIGN = {"svg", "annotation", "annotation-xml"}
#: An opening tag that ends an open element of the same kind.
ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CLOSES_P = {"address", "article", "aside", "blockquote", "div", "dl", "fieldset", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6",
            "header", "hr", "main", "nav", "ol", "pre", "section", "table", "ul"}


class Element(NamedTuple):
    """An open element. It sums up all above it, so that a block costs the same at any depth."""

    name: str
    parent: str
    words: int  # hashed words of it and of all above, one bit each
    depth: int
    linked: bool  # in a link
    block: str  # the nearest element that is not inline


OUTSIDE = Element("", "", 0, 0, False, "")


@dataclass
class Block:
    """Text between block-level tags, the element that holds it, and its characters inside links."""

    text: str
    within: Element
    linked: int


@dataclass
class Reader:
    """Reads a page into blocks. Unclosed and unopened tags are borne as browsers bear them."""

    open: list[Element] = field(default_factory=lambda: [OUTSIDE])
    held: Counter = field(default_factory=Counter)  # open elements by name
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    blocks: list[Block] = field(default_factory=list)

    def read(self, page: str) -> list[Block]:
        at = 0
        while tag := TOKEN.search(page, at):
            self.add(page[at:tag.start()])
            at = tag.end()
            if not tag[2]:
                continue
            name = tag[2].lower()
            if tag[1]:
                self.close(name)
            elif name in FOREIGN and tag[3].endswith("/"):
                continue
            elif name in SILENT:
                end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
                at = end.end() if end else len(page)
            else:
                self.start(name, tag[3])
        self.add(page[at:])
        self.flush()
        return self.blocks

    def add(self, text: str) -> None:
        if text:
            self.parts.append(text)
            if self.open[-1].linked:
                self.linked += len(text)

    def flush(self) -> None:
        text = " ".join(html.unescape("".join(self.parts)).split())
        if text:
            self.blocks.append(Block(text, self.open[-1], self.linked))
        self.parts, self.linked = [], 0

    def border(self, name: str) -> None:
        if name in PARTING:
            self.parts.append(" ")
        elif name not in INLINE:
            self.flush()

    def start(self, name: str, rest: str) -> None:
        self.border(name)
        ends = ENDS.get(name, {"p"} if name in CLOSES_P else set())
        if self.open[-1].block in ends:
            self.leave(self.open[-1].block)
        if name not in VOID and not rest.endswith("/"):
            names, above = " ".join(n.strip("\"'") for n in NAMES.findall(rest)), self.open[-1]
            self.held[name] += 1
            self.open.append(Element(name, above.name, above.words | element_words(name, names), above.depth + 1,
                                     above.linked or name == "a", above.block if name in INLINE else name))

    def close(self, name: str) -> None:
        self.border(name)
        if self.held[name]:
            self.leave(name)

    def leave(self, name: str) -> None:
        """Closes the innermost element of this name and all within it."""
        last = None
        while last != name:
            last = self.open.pop().name
            self.held[last] -= 1


@functools.lru_cache(100_000)
def bucket(word: str, size: int) -> int:
    return zlib.crc32(word.encode("utf-8", "replace")) % size


@functools.lru_cache(20_000)
def element_words(name: str, names: str) -> int:
    """Hashed words of an element and its names, one bit each."""
    return sum(1 << b for b in {bucket(w.lower(), PATH) for w in [name, *NAME_WORD.findall(f"{name} {names}")]})


def path_words(within: Element) -> np.ndarray:
    """1 for each hashed word of all elements above a block; the two nearest also count on their own."""
    words = within.words
    for i, name in enumerate((within.name, within.parent)):
        if name:
            words |= 1 << bucket(f"{i}:{name}", PATH)
    return np.unpackbits(np.frombuffer(words.to_bytes(PATH // 8, "little"), np.uint8), bitorder="little")


def vectors(blocks: list[Block]) -> np.ndarray:
    """One row for each block."""
    out = np.zeros((len(blocks), PATH + WORDS + MEASURES), np.float32)
    for row, block in zip(out, blocks):
        row[:PATH] = path_words(block.within)
        words = block.text.lower().split(" ")
        found = np.bincount([bucket(w, WORDS) for w in words], minlength=WORDS)
        row[PATH:PATH + WORDS] = found / np.sqrt(found @ found)
        row[PATH + WORDS:] = (np.log1p(len(words)) / 3, min(1.0, block.linked / len(block.text)), block.text[-1] in ".!?:;\"",
                              block.within.depth / 8, 1)
    return out


@dataclass
class Labeller:
    """A bidirectional LSTM. Each direction has weights for input and state; ``top`` gives the roles."""

    inputs: np.ndarray  # values x (2 directions x 4 gates x units)
    back: np.ndarray  # 2 x units x (4 x units)
    top: np.ndarray  # (2 x units + 1) x roles

    def enter(self, x: np.ndarray) -> np.ndarray:
        """What the vectors x add to the gates of both directions."""
        return (x.reshape(-1, x.shape[-1]) @ self.inputs).reshape(*x.shape[:-1], 2, 4 * UNITS)

    def run(self, gates: np.ndarray, mask: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
        """States (steps x pages x 2 units) for gates of steps x pages, and what the way back needs, if it is to be kept."""
        states, kept = np.zeros((*gates.shape[:2], 2 * UNITS), np.float32), []
        for d in range(2):
            h = c = np.zeros((gates.shape[1], UNITS), np.float32)
            steps = range(len(gates)) if d == 0 else range(len(gates) - 1, -1, -1)
            trace = []
            for t in steps:
                a = gates[t, :, d] + h @ self.back[d]
                i, f, o = (np.tanh(0.5 * a[:, k * UNITS:(k + 1) * UNITS]) * 0.5 + 0.5 for k in range(3))
                g = np.tanh(a[:, 3 * UNITS:])
                after = (f * c + i * g) * mask[t]
                shown = np.tanh(after)
                if keep:
                    trace.append((t, h, c, i, f, o, g, shown))
                h, c = o * shown, after
                states[t, :, d * UNITS:(d + 1) * UNITS] = h
            kept.append(trace)
        return states, kept

    def roles(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """The role number of every block of every page, from their vectors."""
        return self.roles_by_gates([self.enter(p) for p in pages])

    def roles_by_gates(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        states = self.run(*side_by_side(pages))[0]
        best = (states @ self.top[:-1] + self.top[-1]).argmax(2)
        return [best[:len(p), i] for i, p in enumerate(pages)]

    def gradients(self, x: np.ndarray, mask: np.ndarray, goal: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross-entropy over all blocks, by backpropagation through time."""
        states, kept = self.run(self.enter(x), mask, keep=True)
        odds = states @ self.top[:-1] + self.top[-1]
        odds = np.exp(odds - odds.max(2)[..., None])
        error = odds / odds.sum(2)[..., None]
        np.put_along_axis(error, goal[..., None], np.take_along_axis(error, goal[..., None], 2) - 1, 2)
        error *= mask / mask.sum()
        above = states.reshape(-1, 2 * UNITS)
        top = np.vstack([above.T @ error.reshape(-1, len(ROLES)), error.sum((0, 1))[None]])
        outer = error @ self.top[:-1].T
        gates, back = np.zeros((*x.shape[:2], 2, 4 * UNITS), np.float32), np.zeros_like(self.back)
        for d in range(2):
            dh = dc = np.zeros((x.shape[1], UNITS), np.float32)
            for t, h, c, i, f, o, g, shown in reversed(kept[d]):
                dh = dh + outer[t, :, d * UNITS:(d + 1) * UNITS]
                dc = (dc + dh * o * (1 - shown * shown)) * mask[t]
                da = np.hstack([dc * g * i * (1 - i), dc * c * f * (1 - f), dh * shown * o * (1 - o), dc * i * (1 - g * g)])
                gates[t, :, d] = da
                back[d] += h.T @ da
                dh, dc = da @ self.back[d].T, dc * f
        return [x.reshape(-1, x.shape[2]).T @ gates.reshape(-1, 8 * UNITS), back, top]


def side_by_side(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages as one array of steps x pages x their values, and 1 where a page has a block."""
    steps = max(map(len, pages))
    x, mask = np.zeros((steps, len(pages), *pages[0].shape[1:]), np.float32), np.zeros((steps, len(pages), 1), np.float32)
    for i, page in enumerate(pages):
        x[:len(page), i], mask[:len(page), i] = page, 1
    return x, mask


#: For each role: elements that hold it, words in their names, and words of its text. A name is used in part of the pages.
PARTS = {
    "article": ("article main div section", "content article post entry story text body main prose single page", ""),
    "menu": ("nav ul div", "nav menu navbar navigation breadcrumb breadcrumbs topnav links pagination pager tabs toc skip",
             "home about contact next previous login search news sitemap more menu"),
    "header": ("header div", "header masthead banner top logo branding site title tagline head", "welcome official site blog daily home"),
    "footer": ("footer div", "footer bottom copyright legal colophon foot", "© copyright rights reserved privacy terms imprint contact"),
    "sidebar": ("aside div section", "sidebar aside widget related recent popular trending side recommended share social tags author archive",
                "related popular read recent posts tags share follow archive categories"),
    "notice": ("div section dialog", "cookie notice consent gdpr alert popup modal overlay banner privacy warning message disclaimer",
               "cookies accept we use consent policy settings agree notice"),
    "advert": ("div aside ins section", "ad ads advert advertisement sponsor sponsored promo promotion banner adsense adbox commercial",
               "advertisement sponsored buy now sale offer discount shop"),
    "form": ("form div", "form newsletter subscribe search signup login register contact subscription input",
             "subscribe email name submit search send password sign newsletter address"),
    "comments": ("section div ol", "comments comment reply respond discussion disqus thread reviews responses feedback",
                 "reply says comment comments ago thanks great leave posted"),
}
SYLLABLES = "an ba che der en fi gu ha in ja ko le mi no or pa que re sch ti un ver wa xi zu ón été äu ñe th es".split()
#: Invented words that fill composed pages.
FILLING = ["".join(w) for size in (1, 2, 3, 4) for w in np.random.default_rng(7).choice(SYLLABLES, (1000, size))]
#: The first of the private characters that name the role of a composed block.
MARK = 0xE000


def compose(rng: np.random.Generator) -> str:
    """One page of known parts; the first character of each block names its role."""
    telling = rng.random() < 0.8  # whether elements carry names

    def words(n: int, cues: str = "") -> str:
        own = [FILLING[i] for i in rng.integers(0, len(FILLING), n)]
        if rng.random() < 0.05:
            own = own[:1] * n
        if cues and rng.random() < 0.6:
            for i in rng.integers(0, n, 1 + n // 4):
                own[i] = rng.choice(cues.split())
        return " ".join(own).capitalize()

    def text(role: str, low: int, high: int, end: str = ".") -> str:
        return chr(MARK + ROLES.index(role)) + words(int(rng.integers(low, high)), PARTS[role][2]) + end

    def hold(role: str, inner: str) -> str:
        elements, names, _ = PARTS[role]
        element = rng.choice(elements.split()) if telling or rng.random() < 0.5 else "div"
        bare = element not in ("div", "section", "ul", "ol", "ins") and rng.random() < 0.6
        named = "" if bare or not telling else f' {rng.choice(["class", "class", "id"])}="{"-".join(rng.choice(names.split(), rng.integers(1, 3), replace=False))}"'
        return f"<{element}{named}>{inner}</{element}>"

    def links(role: str) -> str:
        items = [f'<a href="/">{text(role, 1, 4, "")}</a>' for _ in range(rng.integers(2, 9))]
        return "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>" if rng.random() < 0.8 else "".join(f"<div>{i}</div>" for i in items)

    def prose(role: str, low: int, high: int, most: int) -> str:
        return "".join(f"<p>{text(role, low, high)}</p>" for _ in range(rng.integers(1, most)))

    def part(role: str) -> str:
        if role == "menu":
            inner = links(role)
        elif role == "form":
            inner = "".join(f"<div><label>{text(role, 1, 4, '')}</label><input></div>" for _ in range(rng.integers(1, 4))) + f"<button>{text(role, 1, 3, '')}</button>"
            inner = inner if rng.random() < 0.7 else f"<p>{text(role, 3, 12)}</p>" + inner
            return hold(role, inner) if rng.random() < 0.3 else f"<form>{inner}</form>"
        elif role == "sidebar":
            inner = f"<h3>{text(role, 1, 4, '')}</h3>" + (links(role) if rng.random() < 0.6 else prose(role, 4, 25, 3))
        elif role == "comments":
            one = [f"<div><b>{text(role, 1, 3, '')}</b><p>{text(role, 3, 40)}</p></div>" for _ in range(rng.integers(1, 5))]
            inner = (f"<h3>{text(role, 1, 4, '')}</h3>" if rng.random() < 0.6 else "") + ("".join(one) if rng.random() < 0.7 else prose(role, 3, 40, 4))
        elif role == "header":
            inner = f"<{(h := rng.choice(['h1', 'h2', 'p', 'div']))}>{text(role, 1, 7, '')}</{h}>"
        else:
            inner = text(role, 2, 25) if rng.random() < 0.6 else prose(role, 2, 20, 3)
        return hold(role, inner)

    def article() -> str:
        blocks = [f"<h1>{text('article', 2, 12, '')}</h1>"] if rng.random() < 0.85 else []
        if blocks and rng.random() < 0.15:
            blocks = [f"<header>{blocks[0]}</header>"]
        for _ in range(rng.integers(1, 14)):
            kind = rng.random()
            if kind < 0.8:
                blocks.append(f"<p>{text('article', 1, int(rng.choice([6, 30, 120])))}" + ("</p>" if rng.random() < 0.9 else "<br>"))
            elif kind < 0.88:
                blocks.append(f"<h2>{text('article', 1, 9, '')}</h2>")
            elif kind < 0.94:
                blocks.append("<ul>" + "".join(f"<li>{text('article', 1, 20, '')}</li>" for _ in range(rng.integers(2, 6))) + "</ul>")
            elif kind < 0.97:
                blocks.append(f"<blockquote>{text('article', 5, 40)}</blockquote>")
            else:
                blocks.append("<table>" + "".join(f"<tr><td>{text('article', 1, 5, '')}</td></tr>" for _ in range(rng.integers(2, 5))) + "</table>")
        if rng.random() < 0.25:  # what is set into an article is no part of it
            blocks.insert(int(rng.integers(0, len(blocks) + 1)), part(str(rng.choice(["advert", "sidebar", "form", "notice"]))))
        if rng.random() < 0.12:
            blocks.append(part("comments"))
        return hold("article", "".join(blocks))

    before = [r for r, p in (("notice", 0.25), ("header", 0.45), ("menu", 0.75), ("advert", 0.4), ("sidebar", 0.15), ("form", 0.15)) if rng.random() < p]
    after = [r for r, p in (("sidebar", 0.35), ("advert", 0.2), ("comments", 0.35), ("form", 0.25), ("menu", 0.1), ("notice", 0.1), ("footer", 0.75)) if rng.random() < p]
    rng.shuffle(before)
    if rng.random() < 0.12:
        before = after = []
    page = "".join(map(part, before)) + article() * (rng.random() < 0.95) + "".join(map(part, after))
    if rng.random() < 0.2:
        page = f'<div class="{rng.choice(["wrapper", "container", "page", "site", "layout", "row", "main"])}">{page}</div>'
    return f"<html><body>{page}</body></html>" if rng.random() < 0.93 else text("article", 3, 60)


def read_marked(page: str) -> tuple[np.ndarray, np.ndarray]:
    """Vectors and roles of a composed page."""
    blocks = Reader().read(page)
    roles = np.array([ord(b.text[0]) - MARK for b in blocks])
    return vectors([Block(b.text[1:], b.within, b.linked) for b in blocks]), roles


@functools.cache
def trained(seed: int = 11) -> Labeller:
    """The labeller after training on composed pages, by Adam. It is the same in every process."""
    rng = np.random.default_rng(seed)
    pages = [p for p in (read_marked(compose(rng)) for _ in range(PAGES)) if len(p[1])]
    size = PATH + WORDS + MEASURES
    parts = [rng.normal(0, s, shape).astype(np.float32) for s, shape in
             ((0.1, (size, 8 * UNITS)), (0.2, (2, UNITS, 4 * UNITS)), (0.2, (2 * UNITS + 1, len(ROLES))))]
    net = Labeller(*parts)
    mean, square = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    for step in range(1, STEPS + 1):
        chosen = [pages[i] for i in rng.integers(0, len(pages), BATCH)]
        x, mask = side_by_side([p[0] for p in chosen])
        goal = np.zeros(x.shape[:2], np.int64)
        for i, (_, roles) in enumerate(chosen):
            goal[:len(roles), i] = roles
        x[..., PATH:PATH + WORDS] *= rng.random((*x.shape[:2], 1)) < 0.5  # so that no role hangs on words alone
        rate = 0.01 * min(1, 2 * (1 - step / (STEPS + 1)))
        for p, g, m, s in zip(parts, net.gradients(x, mask, goal), mean, square):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8) + rate * DECAY * p
    return net


def entered(blocks: list[Block], net: Labeller) -> np.ndarray:
    """A page's gates, which are much smaller than its vectors."""
    return np.concatenate([net.enter(vectors(blocks[i:i + VECTORS])) for i in range(0, len(blocks), VECTORS)])


def label_pages(pages: list[str], net: Labeller) -> list[list[dict]]:
    """role and text of each block of each page."""
    read = [Reader().read(page) for page in pages]
    out: list[list[dict]] = [[] for _ in pages]
    order = sorted((i for i, blocks in enumerate(read) if blocks), key=lambda i: len(read[i]))
    while order:
        longest = len(read[order[-1]])
        n = min(len(order), PAGES_BESIDE, max(1, BESIDE // longest // 8))
        own, order = order[-n:], order[:-n]
        for i, roles in zip(own, net.roles_by_gates([entered(read[i], net) for i in own])):
            out[i] = [{"role": ROLES[r], "text": b.text} for r, b in zip(roles, read[i])]
    return out


def page_blocks(pages: DataFrame, html_col: str = "html") -> Column:
    """The blocks of each page in order, as an array of role and text; none for a null or empty page."""
    held = pages.sparkSession.sparkContext.broadcast(trained())

    @F.pandas_udf("array<struct<role:string,text:string>>")
    def labelled(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found, waiting, chars = [], [], 0
            for page in texts.fillna(""):
                waiting.append(page)
                chars += len(page)
                if len(waiting) == PAGES_READ or chars > CHARS_READ:
                    found += label_pages(waiting, held.value)
                    waiting, chars = [], 0
            yield pd.Series(found + label_pages(waiting, held.value), dtype=object)

    return labelled(F.col(html_col))


def main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` without its html, with ``text``: the article's blocks, joined by an empty line.

    White space within a block is one space. A null or empty page, and one without an article,
    has an empty text. An existing column ``text`` is replaced; all others stay.
    """
    own = F.filter("_blocks", lambda b: b["role"] == "article")
    others = [c for c in pages.columns if c not in (html_col, "text", "_blocks")]
    return pages.select(*others, page_blocks(pages, html_col).alias("_blocks")).select(
        *others, F.array_join(F.transform(own, lambda b: b["text"]), "\n\n").alias("text"))
