"""Main text of web pages by a recurrent block labeller.

A page becomes a sequence of leaf blocks. Each block is seen as the hashed names on its tag path, hashed words
and a few measures. A bidirectional LSTM in numpy reads the whole sequence both ways and says of each block
whether it belongs to the article. It is fitted on practice pages, laid out at random from known parts.
"""

from __future__ import annotations

import html
import random
import re
import zlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from salesflow.llm.staging import map_rows

PATH_SLOTS, WORD_SLOTS, MEASURES = 256, 64, 4
UNITS = 12
PRACTICE_PAGES = 600
#: Pages read together, and blocks in them at most (one page may have more).
TOGETHER, TOGETHER_BLOCKS = 64, 20_000

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|select|title)(?=[\s/>])"
    r"(?:(?:[^>\"']|\"[^\"]*\"|'[^']*')*(?<=/)>|.*?(?:</\1\s*>|\Z))"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)/?>|<[!?][^>]*>|[^<]+|<", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements inside a line of text, those without an end tag, and those whose start ends an open one like them.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
             "strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
SELF_ENDING = {"li": {"li"}, "p": {"p"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
               "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


def slot(name: str, slots: int) -> int:
    return zlib.crc32(name.encode()) % slots


def leaf_blocks(page: str) -> list[tuple[tuple[str, ...], str, float]]:
    """(names on the tag path, text, share of it in links) of each block with text, in page order."""
    blocks, path, text, linked = [], [], [], 0

    def flush() -> None:
        nonlocal linked
        joined = " ".join(html.unescape("".join(text)).split())
        if joined:
            names = tuple(n for tag, own in path if tag not in INLINE for n in (tag, *own))
            blocks.append((names, joined, min(1.0, linked / len(joined))))
        text.clear()
        linked = 0

    def close(tags: set[str], within: set[str] = frozenset()) -> None:
        for i in range(len(path) - 1, -1, -1):
            if path[i][0] in tags:
                del path[i:]
                return
            if path[i][0] in within:
                return

    for token in TOKEN.finditer(page):
        tag = token[3]
        if tag is None:
            if token[1]:
                # Unseen elements inside a line don't end it.
                if token[1].lower() in ("textarea", "select", "title"):
                    flush()
            elif token[0][0] != "<" or token[0] == "<":
                text.append(token[0])
                linked += len(token[0]) if any(t == "a" for t, _ in path) else 0
            continue
        tag = tag.lower()
        if tag in ("br", "hr"):
            text.append(" ")
        if tag in VOID:
            continue
        if tag not in INLINE:
            flush()
        if token[2]:
            close({tag}, set() if tag not in INLINE else {"p", "li", "td", "div"})
            continue
        if tag not in INLINE:
            # A block inside a paragraph ends it; open inline elements end with it.
            close(SELF_ENDING.get(tag, set()) | {"p"}, {"ul", "ol", "table", "div", "article", "section", "td", "aside"})
        own = [w.lower() for m in NAMES.finditer(token[4]) for w in re.split(r"[\s_-]+", m[1] or m[2] or m[3] or "") if w]
        path.append((tag, own))
    flush()
    return blocks


def block_inputs(blocks: list[tuple[tuple[str, ...], str, float]], known: frozenset[str] | None = None) -> np.ndarray:
    """One row of inputs per block; of the names on its path, only ``known`` ones count, if given."""
    x = np.zeros((len(blocks), PATH_SLOTS + WORD_SLOTS + MEASURES), np.float32)
    for row, (names, text, links) in zip(x, blocks):
        for name in names if known is None else known.intersection(names):
            row[slot(name, PATH_SLOTS)] = 1
        words = text.lower().split()
        for word in words:
            row[PATH_SLOTS + slot(word, WORD_SLOTS)] += 1 / len(words)
        row[-MEASURES:] = 1, min(len(text), 1000) / 1000, links, text[-1] in ".!?"
    return x


class BlockLabeller:
    """A bidirectional LSTM over block inputs with one output per block."""

    def __init__(self, seed: int = 1):
        #: Names met in learning; others would share their slots.
        self.names: frozenset[str] | None = None
        r, n = np.random.default_rng(seed), PATH_SLOTS + WORD_SLOTS + MEASURES
        self.weights = [r.normal(0, s, shape).astype(np.float32) for _ in "fb" for s, shape in (
            (0.1, (n, 4 * UNITS)), (0.2, (UNITS, 4 * UNITS)))] + [r.normal(0, 0.3, (2 * UNITS,)).astype(np.float32), np.zeros(1, np.float32)]

    @staticmethod
    def sigmoid(x: np.ndarray) -> np.ndarray:
        return 0.5 * np.tanh(0.5 * x) + 0.5

    def read(self, x: np.ndarray, there: np.ndarray, wx: np.ndarray, wh: np.ndarray, learning: bool = True):
        """Hidden states of one direction over ``x`` (steps, pages, inputs), and when learning what the way back needs."""
        gates_x = x @ wx
        h = c = np.zeros((x.shape[1], UNITS), np.float32)
        kept = []
        for t in range(len(x)):
            g = gates_x[t] + h @ wh
            i, f, o = (self.sigmoid(g[:, k * UNITS:(k + 1) * UNITS] + (k == 1)) for k in range(3))
            u = np.tanh(g[:, 3 * UNITS:])
            on = there[t][:, None]
            new = f * c + i * u
            tc = np.tanh(new)
            before = (h, c, i, f, o, u, tc) if learning else ()
            c, h = on * new, on * (o * tc)
            kept.append((*before, h))
        return np.stack([k[-1] for k in kept]), kept

    def unread(self, grad_h: np.ndarray, x: np.ndarray, there: np.ndarray, wh: np.ndarray, kept: list):
        """Gradients of the two weight tables of one direction."""
        dwh, dh, dc = np.zeros_like(wh), np.zeros_like(grad_h[0]), np.zeros_like(grad_h[0])
        dg = np.zeros((*grad_h.shape[:2], 4 * UNITS), np.float32)
        for t in range(len(x) - 1, -1, -1):
            before_h, before_c, i, f, o, u, tc, _ = kept[t]
            on = there[t][:, None]
            dh = (dh + grad_h[t]) * on
            dc = dc * on + dh * o * (1 - tc * tc)
            dg[t] = np.hstack([dc * u * i * (1 - i), dc * before_c * f * (1 - f), dh * tc * o * (1 - o), dc * i * (1 - u * u)])
            dwh += before_h.T @ dg[t]
            dh, dc = dg[t] @ wh.T, dc * f
        return np.tensordot(x, dg, ((0, 1), (0, 1))), dwh

    def padded(self, pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        steps = max(map(len, pages))
        x, there = np.zeros((steps, len(pages), pages[0].shape[1]), np.float32), np.zeros((steps, len(pages)), np.float32)
        for k, page in enumerate(pages):
            x[:len(page), k], there[:len(page), k] = page, 1
        return x, there

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page, the chance of each block to be main text."""
        x, there = self.padded(pages)
        fx, fh, bx, bh, out, bias = self.weights
        forward, _ = self.read(x, there, fx, fh, learning=False)
        backward, _ = self.read(x[::-1], there[::-1], bx, bh, learning=False)
        p = self.sigmoid(np.concatenate([forward, backward[::-1]], axis=2) @ out + bias)
        return [p[:len(page), k] for k, page in enumerate(pages)]

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], rounds: int = 12, rate: float = 0.02) -> BlockLabeller:
        m, v, step = [0.0] * 6, [0.0] * 6, 0
        for _ in range(rounds):
            for at in range(0, len(pages), 40):
                step += 1
                x, there = self.padded(pages[at:at + 40])
                y = np.zeros_like(there)
                for k, own in enumerate(labels[at:at + 40]):
                    y[:len(own), k] = own
                fx, fh, bx, bh, out, bias = self.weights
                forward, kept_f = self.read(x, there, fx, fh)
                backward, kept_b = self.read(x[::-1], there[::-1], bx, bh)
                both = np.concatenate([forward, backward[::-1]], axis=2)
                error = (self.sigmoid(both @ out + bias) - y) * there / there.sum()
                spread = error[:, :, None] * out
                gradients = [*self.unread(spread[:, :, :UNITS], x, there, fh, kept_f),
                             *self.unread(spread[::-1, :, UNITS:], x[::-1], there[::-1], bh, kept_b),
                             np.tensordot(error, both, 2), np.array([error.sum()], np.float32)]
                for k, g in enumerate(gradients):
                    m[k], v[k] = 0.9 * m[k] + 0.1 * g, 0.99 * v[k] + 0.01 * g * g
                    self.weights[k] = self.weights[k] - np.float32(rate) * (m[k] / (1 - 0.9 ** step)) / (np.sqrt(v[k] / (1 - 0.99 ** step)) + 1e-7)
        return self


#: Openings of practice parts: boilerplate that stands around or inside an article, and article holders.
AROUND = ['<nav>', '<nav class="menu">', '<div class="nav navbar">', '<ul class="menu">', '<div id="menu">', '<header>',
          '<div class="header">', '<div id="header" class="site-header">', '<div class="ad">', '<div class="ads banner">',
          '<div class="advert">', '<div class="advertisement sponsored">', '<aside>', '<div class="sidebar">',
          '<aside class="related">', '<div id="sidebar" class="widget">', '<div class="cookie notice">',
          '<div class="cookie-banner">', '<div role="alert" class="notice">', '<div class="popup newsletter">', '<form>',
          '<form class="search">', '<div class="breadcrumb breadcrumbs">', '<div class="share social">']
AFTER = ['<footer>', '<div class="footer">', '<div id="footer" class="site-footer">', '<section class="comments">',
         '<div id="comments">', '<div class="comment-list comments">', '<ol class="comments">', '<div class="related">',
         '<section id="comments" class="reader comments">', '<div class="copyright">', '<form class="comment-form">']
HOLDERS = ['<article>', '<main>', '<main><article>', '<div class="content">', '<div id="content" class="main">',
           '<div class="article-body">', '<div class="post entry-content">', '<section class="story">', '<div role="main">']


def practice_page(r: random.Random) -> tuple[str, list[int]]:
    """A page of random words in known parts, and for each of its blocks whether it is article text."""
    labels: list[int] = []

    def words(low: int, high: int) -> str:
        return " ".join("".join(r.choices("aeinorstlhdu", k=r.randint(1, 9))) for _ in range(r.randint(low, high)))

    def element(label: int, start: str, text: str) -> str:
        labels.append(label)
        return f"{start}{text}</{re.match(r'<(\w+)', start)[1]}>"

    def closed(start: str, inner: str) -> str:
        return start + inner + "".join(f"</{tag}>" for tag in reversed(re.findall(r"<(\w+)", start)))

    def noise(start: str) -> str:
        kind = r.random()
        if kind < 0.4:
            items = "".join(element(0, "<li>", f'<a href="/">{words(1, 3)}</a>') for _ in range(r.randint(2, 8)))
            return closed(start, items if start.startswith(("<ul", "<ol")) else f"<ul>{items}</ul>")
        if kind < 0.7:
            labels.append(0)
            return closed(start, words(1, 40) + r.choice(("", ".")))
        return closed(start, "".join(element(0, r.choice(("<p>", "<h2>", "<div>", "<p>")), words(1, 60) + ".")
                                     for _ in range(r.randint(1, 4))))

    def article(start: str) -> str:
        parts = [element(1, "<h1>", words(2, 15))] if r.random() < 0.8 else []
        for _ in range(r.randint(1, 14)):
            if r.random() < 0.08:
                parts.append(noise(r.choice(AROUND + AFTER[3:])))
            parts.append(element(1, r.choice(("<p>",) * 8 + ("<h2>", "<blockquote>", "<pre>", "<li>", "<td>", "<div>")),
                                 words(1, r.choice((2, 10, 80))) + r.choice((".", ".", ""))))
        return closed(start, "".join(parts))

    body = "".join(noise(r.choice(AROUND)) for _ in range(r.randint(0, 4)))
    body += article(r.choice(HOLDERS[:3] if r.random() < 0.5 else HOLDERS))
    body += "".join(noise(r.choice(AFTER + AROUND[12:16])) for _ in range(r.randint(0, 3)))
    return f"<html><body>{body}</body></html>", labels


def fit_labeller(pages: int = PRACTICE_PAGES, seed: int = 5) -> BlockLabeller:
    """A labeller fitted on practice pages; the same seed gives the same labeller."""
    r = random.Random(seed)
    made = [practice_page(r) for _ in range(pages)]
    parsed = [(leaf_blocks(page), labels) for page, labels in made]
    known = [(block_inputs(blocks), np.array(labels)) for blocks, labels in parsed if len(blocks) == len(labels)]
    labeller = BlockLabeller(seed).fit([x for x, _ in known], [y for _, y in known])
    labeller.names = frozenset(name for blocks, _ in parsed for names, _, _ in blocks for name in names)
    return labeller


def extract_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for each row of ``pages(page_id, url, html)``.

    The blocks found to be main text are joined in page order by a space. Null or empty html gives an empty
    text. Repeated rows and null ids are kept as they come.
    """

    def extract(rows: Iterator[tuple]) -> Iterator[tuple]:
        held: list[tuple] = []

        def label() -> Iterator[tuple]:
            held.sort(key=lambda page: len(page[2]))
            at = 0
            while at < len(held):
                end = at + 1
                while end < len(held) and end - at < TOGETHER and (end - at) * len(held[end][2]) < TOGETHER_BLOCKS:
                    end += 1
                part, at = held[at:end], end
                found = labeller.label([block_inputs(blocks, labeller.names) for *_, blocks in part]) if part[-1][2] else [()] * len(part)
                for (page_id, url, blocks), chances in zip(part, found):
                    text = " ".join(text for (_, text, _), p in zip(blocks, chances) if p >= 0.5)
                    yield page_id, url, text, len(text)
            held.clear()

        for page_id, url, source in rows:
            held.append((page_id, url, leaf_blocks(source or "")))
            if len(held) >= 8 * TOGETHER:
                yield from label()
        yield from label()

    return map_rows(pages.select("page_id", "url", "html"), extract,
                    "page_id long, url string, text string, n_chars long", rows_out=2_000)
