"""Main text of web pages: a bidirectional LSTM labels each block as article or not."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from functools import lru_cache
from html.parser import HTMLParser
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from assay.llm.texts import map_texts

WEIGHTS = Path(__file__).with_name("page_text_weights.npz")
HIDDEN = 12
TAG_BINS, NAME_BINS, WORD_BINS = 64, 96, 32
INPUTS = TAG_BINS + NAME_BINS + WORD_BINS + 6
# Blocks of a group of pages that are labelled together.
GROUP_BLOCKS = 20_000

# Elements that stand inside a line of text; any other element ends the block before it.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements whose text is never shown as text of the page.
UNSEEN = {"script", "style", "title", "noscript", "template", "svg", "iframe", "object"}
# An element of these kinds ends an open one of the same kind.
CLOSED_BY_NEXT = {"p", "li", "td", "th", "tr", "dt", "dd", "option"}
# An open element is not ended by the next of its kind if one of these was opened in between.
CONTAINERS = frozenset({"table", "ul", "ol", "dl", "select", "div", "article", "section"})
SPACE = re.compile(r"\s+")


@lru_cache(maxsize=100_000)
def bin_of(word: str, bins: int) -> int:
    return crc32(word.encode(errors="replace")) % bins


class Blocks(HTMLParser):
    """Collects the blocks of a page: their text, path and share of linked text.

    Where each kind of element is open, and how often each bin occurs on the path, is
    kept up to date, so that the time for a page grows with its length even if nothing
    on it is ever closed.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.path: list[tuple[str, tuple[int, ...]]] = []
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # by tag, where on the path it is open
        self.open_bins: Counter[int] = Counter()
        self.unseen = 0
        self.blocks: list[tuple[str, frozenset[int], float]] = []
        self.parts: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        text = SPACE.sub(" ", "".join(self.parts)).strip()
        if text:
            self.blocks.append((text, frozenset(self.open_bins), min(1.0, self.linked / len(text))))
        self.parts, self.linked = [], 0

    # Markup that nothing closes runs to the end of the page, as in browsers. The parser
    # would look for its end again from each sign that follows.

    def to_end_if_open(self, at: int, end: int) -> int:
        return len(self.rawdata) if end < 0 and self.rawdata.find(">", at) < 0 else end

    def parse_starttag(self, i):
        return self.to_end_if_open(i, super().parse_starttag(i))

    def parse_endtag(self, i):
        return self.to_end_if_open(i, super().parse_endtag(i))

    def parse_pi(self, i):
        return self.to_end_if_open(i, super().parse_pi(i))

    def parse_html_declaration(self, i):
        if self.rawdata.startswith("<![", i):  # sections are no part of HTML and end like a tag
            return self.rawdata.find(">", i) + 1 or len(self.rawdata)
        return self.to_end_if_open(i, super().parse_html_declaration(i))

    def parse_comment(self, i, report=True):
        end = super().parse_comment(i, report)
        return len(self.rawdata) if end < 0 else end

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.parts.append(" ")
        if tag not in INLINE:
            self.end_block()
        if tag in VOID:
            return
        if tag == "body":  # the end tag of the head may be left out
            self.leave("head")
        if tag in CLOSED_BY_NEXT or tag not in INLINE and any(t == "p" for t, _ in self.path[-3:]):
            self.leave(tag if tag in CLOSED_BY_NEXT else "p", CONTAINERS)
        names = [w for key, value in attrs if key in ("class", "id", "role") and value
                 for w in re.findall(r"[a-z]+", value.lower())]
        bins = (bin_of(tag, TAG_BINS), *(TAG_BINS + bin_of(w, NAME_BINS) for w in names))
        self.places[tag].append(len(self.path))
        self.path.append((tag, bins))
        self.open_bins.update(bins)
        self.unseen += tag in UNSEEN

    def leave(self, tag: str, within: frozenset[str] = frozenset()) -> None:
        """Leave the innermost open ``tag``, unless an element of ``within`` lies between."""
        innermost = lambda t: self.places[t][-1] if self.places.get(t) else -1
        at = innermost(tag)
        if at < 0 or any(innermost(t) > at for t in within):
            return
        for left, bins in reversed(self.path[at:]):
            self.places[left].pop()
            self.unseen -= left in UNSEEN
            for b in bins:
                self.open_bins[b] -= 1
                if not self.open_bins[b]:
                    del self.open_bins[b]
        del self.path[at:]

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.end_block()
        self.leave(tag)

    def handle_data(self, data):
        if self.unseen:
            return
        self.parts.append(data)
        if self.places.get("a"):
            self.linked += len(data)


def blocks_of(html: str) -> list[tuple[str, frozenset[int], float]]:
    parser = Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks


def inputs_of(blocks: list[tuple[str, frozenset[int], float]]) -> np.ndarray:
    """One row per block: bins of its path, its words, and figures on its text."""
    out = np.zeros((len(blocks), INPUTS), np.float32)
    base = TAG_BINS + NAME_BINS
    for row, (text, bins, linked) in zip(out, blocks):
        row[list(bins)] = 1
        words = text.lower().split()
        counts = np.bincount([bin_of(w, WORD_BINS) for w in words], minlength=WORD_BINS)
        row[base:base + WORD_BINS] = counts / np.sqrt(counts @ counts)  # of length 1, however long the block
        row[-6:] = (np.log1p(len(words)) / 4, linked, text[-1] in ".!?:;\"", sum(map(text.count, ",.")) / (1 + len(words)),
                    text[0].isupper(), len(words) > 12)
    return out


def lstm(x: np.ndarray, real: np.ndarray, w: dict[str, np.ndarray], way: str) -> tuple[np.ndarray, list]:
    """Run one direction over (pages, blocks, inputs); returns the states and the tape for training."""
    pages, length, _ = x.shape
    h, c = np.zeros((pages, HIDDEN), np.float32), np.zeros((pages, HIDDEN), np.float32)
    states, tape = np.zeros((pages, length, HIDDEN), np.float32), []
    into = x @ w[f"in_{way}"] + w[f"bias_{way}"]
    for t in range(length) if way == "ahead" else range(length - 1, -1, -1):
        z = into[:, t] + h @ w[f"back_{way}"]
        gates = 1 / (1 + np.exp(-np.clip(z[:, :3 * HIDDEN], -30, 30)))
        keep, let, show = np.split(gates, 3, axis=1)
        fresh = np.tanh(z[:, 3 * HIDDEN:])
        now = keep * c + let * fresh
        on = real[:, t, None]
        tape.append((t, h, c, keep, let, show, fresh, now))
        c, h = np.where(on, now, c), np.where(on, show * np.tanh(now), h)
        states[:, t] = h
    return states, tape


def label(x: np.ndarray, real: np.ndarray, w: dict[str, np.ndarray]) -> np.ndarray:
    """The log-odds that each block belongs to the article."""
    return np.concatenate([lstm(x, real, w, way)[0] for way in ("ahead", "behind")], axis=2) @ w["out"] + w["bias_out"]


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((len(pages), max(map(len, pages)), INPUTS), np.float32)
    real = np.zeros(x.shape[:2], bool)
    for i, page in enumerate(pages):
        x[i, :len(page)], real[i, :len(page)] = page, True
    return x, real


@lru_cache(maxsize=1)
def read_weights() -> dict[str, np.ndarray]:
    with np.load(WEIGHTS) as saved:
        return {name: saved[name].astype(np.float32) for name in saved.files}


def main_texts(pages: list[str]) -> list[str]:
    """The article blocks of each page, in page order, one to a line."""
    found = [blocks_of(html) for html in pages]
    texts = [""] * len(pages)
    order = sorted((i for i in range(len(pages)) if found[i]), key=lambda i: len(found[i]))
    while order:  # pages of similar length together, longest first
        size = max(1, GROUP_BLOCKS // len(found[order[-1]]))
        group, order = order[-size:], order[:-size]
        scores = label(*padded([inputs_of(found[i]) for i in group]), read_weights())
        for i, row in zip(group, scores):
            texts[i] = "\n".join(text for (text, _, _), score in zip(found[i], row) if score > 0)
    return texts


def page_texts(pages: DataFrame, keep: list[str], html: str = "html") -> DataFrame:
    """The main text of each page: its article, without what surrounds it.

    A page is cut into blocks where a line of text ends. The network reads for each
    block the elements it lies in, their class names and its words, over the whole page
    in both directions, and says which blocks are the article. Character references are
    decoded, white space inside a block becomes one space, and blocks are joined by line
    feeds. Pages of any length are read whole.

    NULL and empty pages, and pages without an article, have an empty text; repeated
    rows keep their rows. Returns the ``keep`` columns, text and n_chars.
    """
    def prepare():
        def compute(texts: pa.Array) -> list:
            found = main_texts([t or "" for t in texts.to_pylist()])
            return [found, list(map(len, found))]
        return compute

    return map_texts(pages, html, keep, T.StructType([T.StructField("text", T.StringType()),
                                                      T.StructField("n_chars", T.LongType())]), prepare)
