"""Training of the page labeller on made-up pages whose article is known."""

from __future__ import annotations

import random
from html import escape

import numpy as np

from assay.llm.page_text import HIDDEN, INPUTS, WEIGHTS, blocks_of, inputs_of, lstm, padded

LETTERS = "abcdefghijklmnoprstuvwyz\u00e9\u00fc\u00f1\u00f3\u00df\u043a\u0438"
ARTICLE = "\u2060"  # marks article text in the made-up pages; removed before training

MAINS = ["article", "article", "main", 'div class="content"', 'div class="post entry"', 'div id="article-body"', 'section class="story"', "div", 'div role="main"']
MENUS = ["nav", 'div class="menu"', 'ul class="nav"', 'div id="navigation"', 'div class="breadcrumb"', "header"]
ASIDES = ["aside", 'div class="sidebar"', 'div class="related links"', 'div class="widget"', 'div class="share social"', 'section class="recommended"']
NOTICES = ['div class="ad"', 'div class="ads banner"', 'div class="cookie notice"', 'div id="consent"', 'div class="promo advert"',
           'div class="newsletter subscribe"', 'div class="sponsored"', 'p class="notice"', 'div role="alert"', 'div class="popup"']
COMMENTS = ['section class="comments"', 'div id="comments"', 'ol class="comment-list"', 'div class="discussion replies"', 'div class="comment"']
FOOTERS = ["footer", 'div class="footer"', 'div id="copyright"', "footer"]


def sentence(rng: random.Random, low: int, high: int) -> str:
    words = ["".join(rng.choice(LETTERS) for _ in range(rng.randint(2, 9))) for _ in range(rng.randint(low, high))]
    return escape(" ".join(words).capitalize() + rng.choice([".", ".", ".", "", "!", "?"]))


def element(opened: str, inside: str) -> str:
    return f"<{opened}>{inside}</{opened.split()[0]}>"


def links(rng: random.Random) -> str:
    items = [f'<a href="/x">{sentence(rng, 1, 3)}</a>' for _ in range(rng.randint(2, 9))]
    return element("ul", "".join(element("li", i) for i in items)) if rng.random() < 0.7 else " | ".join(items)


def page(rng: random.Random) -> str:
    """A made-up page; every block of its article begins with ``ARTICLE``."""
    mark = lambda tag, low, high: element(tag, ARTICLE + sentence(rng, low, high))
    body = [mark(rng.choice(["h1", "h1", "h2"]), 2, 14)] if rng.random() < 0.85 else []
    for _ in range(rng.choice([1, 1, 2, 3, 5, 8, 14])):
        kind = rng.random()
        if kind < 0.75:
            body.append(mark("p", 2, rng.choice([4, 12, 40, 90])))
        elif kind < 0.83:
            body.append(mark(rng.choice(["h2", "h3"]), 1, 7))
        elif kind < 0.9:
            body.append(element("ul", "".join(mark("li", 2, 14) for _ in range(rng.randint(2, 5)))))
        elif kind < 0.95:
            body.append(mark(rng.choice(["blockquote", "pre", "td", "figcaption"]), 3, 30))
        else:
            body.append(element(rng.choice(NOTICES + ASIDES), sentence(rng, 2, 12)))
    plain = lambda low, high: element("p", sentence(rng, low, high)) if rng.random() < 0.5 else sentence(rng, low, high)
    before = [element(rng.choice(MENUS), links(rng))] if rng.random() < 0.9 else []
    before += [element(rng.choice(NOTICES), plain(2, 25)) for _ in range(rng.choice([0, 1, 1, 2]))]
    if rng.random() < 0.3:
        before.insert(0, element(rng.choice(["header", 'div class="header logo"']), sentence(rng, 1, 5)))
    after = []
    if rng.random() < 0.35:
        after.append(element(rng.choice(COMMENTS), "".join(
            element(rng.choice(["div", "li", "p", 'div class="comment"', "article"]), plain(2, 30)) for _ in range(rng.randint(1, 6)))))
    if rng.random() < 0.45:
        after.append(element(rng.choice(ASIDES), links(rng) if rng.random() < 0.6 else plain(2, 20)))
    if rng.random() < 0.25:
        after.append(element("form", f"<label>{sentence(rng, 1, 3)}</label><button>{sentence(rng, 1, 2)}</button>" + plain(1, 8)))
    if rng.random() < 0.3:
        after.append(element(rng.choice(NOTICES), plain(2, 20)))
    rng.shuffle(after)
    if rng.random() < 0.25 and after:
        before.append(after.pop())
    end = [element(rng.choice(FOOTERS), "&copy; " + sentence(rng, 2, 20))] if rng.random() < 0.9 else []
    article = element(rng.choice(MAINS), "".join(body))
    middle = "".join([*before, article, *after])
    return element("html", element("body", (element(rng.choice(["div", 'div class="wrapper page"']), middle) if rng.random() < 0.4 else middle) + "".join(end)))


def labelled(rng: random.Random) -> tuple[np.ndarray, np.ndarray]:
    blocks = blocks_of(page(rng))
    truth = np.array([ARTICLE in text for text, _, _ in blocks], np.float32)
    return inputs_of([(text.replace(ARTICLE, "") or "x", bins, linked) for text, bins, linked in blocks]), truth


def gradients(x: np.ndarray, real: np.ndarray, truth: np.ndarray, w: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Slopes of the cross-entropy, by going back through time."""
    runs = {way: lstm(x, real, w, way) for way in ("ahead", "behind")}
    states = np.concatenate([runs["ahead"][0], runs["behind"][0]], axis=2)
    error = (1 / (1 + np.exp(-(states @ w["out"] + w["bias_out"]))) - truth) * real / real.sum()
    slopes = {"out": np.einsum("ntk,nt->k", states, error), "bias_out": error.sum()}
    for way, (_, tape), part in (("ahead", runs["ahead"], slice(HIDDEN)), ("behind", runs["behind"], slice(HIDDEN, None))):
        dz_all = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32)
        dh, dc = np.zeros((len(x), HIDDEN), np.float32), np.zeros((len(x), HIDDEN), np.float32)
        back = np.zeros_like(w[f"back_{way}"])
        for t, h, c, keep, let, show, fresh, now in reversed(tape):
            on = real[:, t, None]
            dh = dh + error[:, t, None] * w["out"][part]
            bent = np.tanh(now)
            dnow = dc + dh * show * (1 - bent ** 2)
            dz = np.concatenate([dnow * c * keep * (1 - keep), dnow * fresh * let * (1 - let),
                                 dh * bent * show * (1 - show), dnow * let * (1 - fresh ** 2)], axis=1) * on
            dz_all[:, t] = dz
            back += h.T @ dz
            dh, dc = np.where(on, dz @ w[f"back_{way}"].T, dh), np.where(on, dnow * keep, dc)
        slopes |= {f"in_{way}": np.einsum("ntd,ntz->dz", x, dz_all, optimize=True), f"back_{way}": back, f"bias_{way}": dz_all.sum(axis=(0, 1))}
    return slopes


def train(pages: int = 3000, rounds: int = 14, seed: int = 5) -> dict[str, np.ndarray]:
    """Fit the labeller to made-up pages with Adam."""
    rng, draw = random.Random(seed), np.random.default_rng(seed)
    examples = sorted((labelled(rng) for _ in range(pages)), key=lambda e: len(e[1]))
    small = lambda *shape: draw.normal(0, 0.1, shape).astype(np.float32)
    w = {"out": small(2 * HIDDEN), "bias_out": np.float32(0)}
    for way in ("ahead", "behind"):
        w |= {f"in_{way}": small(INPUTS, 4 * HIDDEN), f"back_{way}": small(HIDDEN, 4 * HIDDEN),
              f"bias_{way}": np.repeat([1, 0, 0, 0], HIDDEN).astype(np.float32)}
    first, second, step = {k: 0 * v for k, v in w.items()}, {k: 0 * v for k, v in w.items()}, 0
    batches = [examples[i:i + 100] for i in range(0, pages, 100)]
    for _ in range(rounds):
        for i in draw.permutation(len(batches)):
            x, real = padded([e[0] for e in batches[i]])
            x = x * (draw.random(x.shape) > 0.15)  # some inputs are hidden, so that no single name decides
            truth = np.zeros(real.shape, np.float32)
            truth[real] = np.concatenate([e[1] for e in batches[i]])
            step += 1
            for name, slope in gradients(x.astype(np.float32), real, truth, w).items():
                first[name] = 0.9 * first[name] + 0.1 * slope
                second[name] = 0.99 * second[name] + 0.01 * slope ** 2
                w[name] = (w[name] - 0.01 * (first[name] / (1 - 0.9 ** step))
                           / (np.sqrt(second[name] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return w


def write_weights(w: dict[str, np.ndarray]) -> None:
    np.savez_compressed(WEIGHTS, **{name: np.asarray(value, np.float16) for name, value in w.items()})
