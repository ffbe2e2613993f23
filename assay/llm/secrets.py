"""Finding secrets in texts: fixed patterns, and a linear-chain random field over tokens."""

from __future__ import annotations

import json
import random
import re
import string
from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from assay.llm.texts import map_texts, text_bytes

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                      re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
LONG_HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ["assign", "access", "hex", "tagged"]
MASK = "[secret]"

OUTSIDE, BEGIN, INSIDE = range(3)
# Words that announce a secret.
ANNOUNCING = ["password", "passwd", "pwd", "passphrase", "secret", "token", "apikey", "api_key", "key", "auth",
              "authorization", "bearer", "credential", "credentials", "private_key", "access_key"]
FEATURES = ["any", "8 or longer", "16 or longer", "24 or longer", "40 or longer", "letters and digits",
            "both cases within", "digits only", "many changes of shape", "very many changes of shape", "has a joiner",
            "announced by the word before", "announced two words before", "after = or :", "after a quote",
            "announced, after = or :, 8 or longer", "next token is long and mixed", "beyond ASCII",
            "text rich in mixed tokens", "text rich in = and :"]
WEIGHTS = Path(__file__).with_name("secret_weights.json")

LOWER, UPPER, DIGIT, JOINER, OTHER = 1, 2, 3, 4, 5
SHAPE = np.array([LOWER if chr(b) in string.ascii_lowercase else UPPER if chr(b) in string.ascii_uppercase
                  else DIGIT if chr(b) in string.digits else JOINER if chr(b) in "+/_-" else OTHER if b > 127 else 0
                  for b in range(256)], np.uint8)
SEPARATORS = "".join(chr(b) for b in range(128) if not SHAPE[b])


@dataclass
class Tokens:
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray  # tokens before each text, and at last the number of all tokens
    features: np.ndarray  # one row per token, one column per name in FEATURES


def tokens_of(texts: list[bytes]) -> Tokens:
    """Tokens (runs of letters, digits and joiners) of several texts, with their features."""
    buffer = b"\n".join(texts) + b"\n"
    raw = np.frombuffer(buffer, np.uint8)
    shape = SHAPE[raw]
    edges = np.flatnonzero(np.diff(shape > 0, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    bounds = np.searchsorted(starts, begins)
    n = len(starts)
    out = np.zeros((n, len(FEATURES)), bool)
    if not n:
        return Tokens(starts, ends, bounds, out)

    def within(flags: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(raw) + 1, np.int32)
        np.cumsum(flags, out=sums[1:])
        return sums[ends] - sums[starts]

    size = ends - starts
    lower, upper, digit = (within(shape == c) for c in (LOWER, UPPER, DIGIT))
    changes = within(np.diff(np.where(shape == OTHER, LOWER, shape), prepend=0) != 0) - 1
    mixed = (lower + upper > 0) & (digit > 0)
    gaps = np.concatenate([[0], ends[:-1]])
    sums = np.zeros(len(raw) + 1, np.int32)
    np.cumsum((raw == 61) | (raw == 58), out=sums[1:])
    assigned = sums[starts] - sums[gaps] > 0
    first = np.zeros(n, bool)
    first[bounds[:-1][bounds[:-1] < n]] = True
    announcing = np.zeros(n, bool)
    for i in np.flatnonzero((size <= 13) & (size >= 3) & np.isin(raw[starts] | 32, [ord(w[0]) for w in ANNOUNCING])
                            & (digit == 0) & (np.append(assigned[1:], False) | np.append(size[1:] >= 12, False)
                                              | np.append(size[2:] >= 12, [False, False])[:n])).tolist():
        announcing[i] = buffer[starts[i]:ends[i]].decode(errors="replace").lower().replace("-", "_") in ANNOUNCING
    one = np.append(False, announcing[:-1]) & ~first
    two = np.append([False, False], announcing[:-2])[:n] & ~first & ~np.append(False, first[:-1])
    counts = np.diff(bounds)
    owner = np.repeat(np.arange(len(texts)), counts)
    rich = lambda flags: (np.bincount(owner, flags, len(texts)) > 0.02 * np.maximum(counts, 1))[owner]
    columns = [np.ones(n, bool), size >= 8, size >= 16, size >= 24, size >= 40, mixed, (lower > 0) & (upper > 1),
               digit == size, changes >= 4, changes >= 8, within(shape == JOINER) > 0, one, two, assigned,
               (raw[starts - 1] == 34) | (raw[starts - 1] == 39), (one | two) & assigned & (size >= 8),
               np.append((mixed & (size >= 16))[1:], False), within(shape == OTHER) > 0,
               rich(mixed), rich(assigned)]
    for i, column in enumerate(columns):
        out[:, i] = column
    return Tokens(starts, ends, bounds, out)


@dataclass
class Field:
    """A linear-chain conditional random field: weights per feature and label, and per label pair."""
    emission: np.ndarray
    transition: np.ndarray

    @classmethod
    def read(cls, path: Path = WEIGHTS) -> Field:
        saved = json.loads(path.read_text())
        return cls(np.array([saved["features"][name] for name in FEATURES]), np.array(saved["transitions"]))

    def labels(self, features: np.ndarray) -> np.ndarray:
        """The best label sequence (Viterbi); tokens before and after count as outside."""
        scores = features @ self.emission
        best, back = scores[0] + self.transition[OUTSIDE], []
        for row in scores[1:]:
            paths = best[:, None] + self.transition
            back.append(paths.argmax(axis=0))
            best = paths.max(axis=0) + row
        path = [int((best + self.transition[:, OUTSIDE]).argmax())]
        for step in reversed(back):
            path.append(int(step[path[-1]]))
        return np.array(path[::-1])

    def spans(self, tokens: Tokens) -> list[tuple[int, int]]:
        """Runs of tokens (first, end) tagged as secrets.

        Relative to all tokens being outside, a run of tagged tokens gains at most the
        sum of what its tokens and the steps between them can gain. Tokens in no run
        with a positive sum are outside in every best sequence; Viterbi runs on the
        short chains that are left between them.
        """
        if not len(tokens.starts):
            return []
        scores = tokens.features @ self.emission
        rest = self.transition[OUTSIDE, OUTSIDE]
        step = max(0.0, self.transition[BEGIN:, BEGIN:].max() - rest)
        enter = max(0.0, self.transition[OUTSIDE, BEGIN:].max() + self.transition[BEGIN:, OUTSIDE].max() - 2 * rest)
        sums = np.concatenate([[0.0], np.cumsum(scores[:, BEGIN:].max(axis=1) - scores[:, OUTSIDE] + step)])
        highest = np.maximum.accumulate(sums[:0:-1])[::-1]
        open_ = np.flatnonzero(highest - np.minimum.accumulate(sums[:-1]) + enter > 0)
        if not len(open_):
            return []
        row = np.searchsorted(tokens.bounds, open_, "right")
        cut = (np.diff(open_) > 1) | (np.diff(row) > 0)
        found: list[tuple[int, int]] = []
        for chain in np.split(open_, np.flatnonzero(cut) + 1):
            labels = self.labels(tokens.features[chain])
            for i, label in zip(chain.tolist(), labels.tolist()):
                if label == INSIDE and found and found[-1][1] == i and i > chain[0]:
                    found[-1] = found[-1][0], i + 1
                elif label != OUTSIDE:
                    found.append((i, i + 1))
        return found


def example(rng: random.Random) -> tuple[str, list[tuple[int, int]]]:
    """A made-up text for training, and where its secrets are, in bytes."""
    letters, alphabet = string.ascii_lowercase + "\u00e9\u00f3\u00fc\u00f1", string.ascii_letters + string.digits
    word = lambda: "".join(rng.choice(letters) for _ in range(rng.choice([2, 3, 4, 5, 6, 7, 9, 12, 18])))
    some = lambda chars, low, high: "".join(rng.choice(chars) for _ in range(rng.randint(low, high)))
    parts: list[tuple[str, bool]] = []
    for _ in range(rng.randint(3, 9)):
        kind = rng.random()
        if kind < 0.5:
            prose = [word() for _ in range(rng.randint(3, 14))]
            parts.append((rng.choice([" ".join(prose).capitalize() + ".", " ".join(prose).upper()]), False))
        elif kind < 0.72:  # harmless: addresses, numbers, names in code, checksums
            parts.append((rng.choice([
                f"{word()}.{rng.randint(1, 99)}@mail{rng.randint(0, 9)}.example.com", f"+1 (555) 555-{some('0123456789', 4, 4)}",
                some(string.digits, 9, 16), f"{word()}_{word()} = {word()}{rng.randint(0, 99)}", f"{word()}: {word()}",
                f"https://{word()}.example.org/{word()}/{rng.randint(1, 99999)}", f"version {rng.randint(0, 9)}.{rng.randint(0, 99)}",
                f"{word()}{word().title()}{word().title()}({word()})", f"checksum {some('0123456789abcdef', 8, 12)}",
                f"the {rng.choice(ANNOUNCING)} {word()} {word()}", f"{word()}-{word()}-{word()}", f"{word().upper()}{rng.randint(10, 9999)}"]), False))
        else:
            name = rng.choice(ANNOUNCING)
            secret = rng.choice([some(alphabet, 10, 48), some("0123456789abcdef", 16, 64), some(alphabet + "+/", 20, 60)])
            if rng.random() < 0.2:
                secret += "." + some(alphabet, 20, 50) + "." + some(alphabet, 20, 40)
            if rng.random() < 0.25 and len(secret) > 20:
                parts.append((secret, True))
            else:
                parts += [(rng.choice([f"{name}=", f"{name}: ", f'{name} = "', f"{name} ", f"{name} is "]), False), (secret, True)]
    text, spans = "", []
    for part, is_secret in parts:
        if is_secret:
            start = len(text.encode())
            spans.append((start, start + len(part)))
        text += part + (" " if is_secret or part[-1] not in '=" ' else "")
    return text, spans


def train(examples: int = 3000, steps: int = 400, seed: int = 7) -> Field:
    """Fit the field to made-up texts by maximum likelihood (forward-backward, Adam)."""
    rng = random.Random(seed)
    chains, truths = [], []
    for _ in range(examples):
        text, spans = example(rng)
        tokens = tokens_of([text.encode()])
        labels = np.zeros(len(tokens.starts), int)
        for a, b in spans:
            inside = np.flatnonzero((tokens.starts >= a) & (tokens.ends <= b))
            labels[inside[:1]], labels[inside[1:]] = BEGIN, INSIDE
        chains.append(tokens.features.astype(float))
        truths.append(labels)
    longest = max(map(len, truths))
    x = np.zeros((examples, longest, len(FEATURES)))
    y, real = np.zeros((examples, longest), int), np.zeros((examples, longest))
    for i, (chain, labels) in enumerate(zip(chains, truths)):
        x[i, :len(labels)], y[i, :len(labels)], real[i, :len(labels)] = chain, labels, 1
    hot = np.eye(3)[y] * real[..., None]
    pairs = np.einsum("nti,ntj->ij", hot[:, :-1], hot[:, 1:])
    theta = np.zeros((len(FEATURES) + 3, 3))
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        emission, transition = theta[:-3], theta[-3:]
        potential = np.exp(np.clip(x @ emission, -30, 30)) * real[..., None] + (1 - real[..., None])
        move = np.exp(transition)
        forward, backward = np.zeros_like(potential), np.ones_like(potential)
        forward[:, 0] = potential[:, 0] / potential[:, 0].sum(axis=1, keepdims=True)
        for t in range(1, longest):
            ahead = np.where(real[:, t, None] > 0, (forward[:, t - 1] @ move) * potential[:, t], forward[:, t - 1])
            forward[:, t] = ahead / ahead.sum(axis=1, keepdims=True)
        for t in range(longest - 2, -1, -1):
            behind = np.where(real[:, t + 1, None] > 0, (backward[:, t + 1] * potential[:, t + 1]) @ move.T, backward[:, t + 1])
            backward[:, t] = behind / behind.sum(axis=1, keepdims=True)
        node = forward * backward
        node = node / node.sum(axis=2, keepdims=True) * real[..., None]
        edge = forward[:, :-1, :, None] * move * (potential[:, 1:] * backward[:, 1:])[:, :, None, :]
        edge = edge / edge.sum(axis=(2, 3), keepdims=True) * real[:, 1:, None, None]
        slope = np.concatenate([np.einsum("ntf,ntl->fl", x, hot - node), pairs - edge.sum(axis=(0, 1))]) / examples - 0.002 * theta
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        theta = theta + 0.1 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return Field(theta[:-3], theta[-3:])


def write_weights(field: Field, path: Path = WEIGHTS) -> None:
    path.write_text(json.dumps({
        "labels": ["outside", "begin", "inside"],
        "features": {name: np.round(row, 3).tolist() for name, row in zip(FEATURES, field.emission)},
        "transitions": np.round(field.transition, 3).tolist()}, indent=1) + "\n")


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of everything the fixed patterns match, in characters."""
    found = []
    if "=" in text or ":" in text:
        found += [(*m.span(), "assign") for m in ASSIGNED.finditer(text) if len(m[2]) >= 8]
    found += [(*m.span(), "access") for m in ACCESS_KEY.finditer(text)]
    return found + [(*m.span(), "hex") for m in LONG_HEX.finditer(text)]


def left_over(text: str, start: int, end: int, taken: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """What the spans ``taken`` leave of a tagged stretch, without separators at the ends of each part."""
    found = []
    for a, b, _ in [*sorted(s for s in taken if s[0] < end and s[1] > start), (end, end, "")]:
        part = text[start:a].lstrip(SEPARATORS) if a > start else ""
        if any(map(str.isalnum, part)):
            found.append((a - len(part), a - len(part) + len(part.rstrip(SEPARATORS)), "tagged"))
        start = max(start, b)
    return found


def tagged_spans(text: str, raw: bytes, runs: list[tuple[int, int]],
                 fixed: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Tagged ``runs`` of bytes as spans of characters, without what the patterns found."""
    # Bytes that begin a character, up to each place; later bytes of a character are 0x80 to 0xBF.
    characters = np.append(0, np.cumsum(np.frombuffer(raw, np.int8) >= -64))
    taken: list[tuple[int, int, str]] = []  # the stretches that the patterns cover, apart and in order
    for a, b, kind in sorted(fixed):
        if taken and a <= taken[-1][1]:
            before, last, _ = taken.pop()
            a, b = before, max(b, last)
        taken.append((a, b, kind))
    found = []
    for a, b in runs:
        start, end = int(characters[a]), int(characters[b])
        near = taken[bisect_right(taken, start, key=lambda s: s[1]):bisect_left(taken, end, key=lambda s: s[0])]
        found += left_over(text, start, end, near)
    return found


def masked(text: str, spans: list[tuple[int, int, str]]) -> str | None:
    """The text with each stretch covered by spans replaced by ``MASK``; None without spans."""
    parts, done = [], 0
    for start, end, _ in sorted(spans):
        if start >= done:
            parts += [text[done:start], MASK]
        done = max(done, end)
    return "".join(parts) + text[done:] if spans else None


def secret_spans(docs: DataFrame, keep: list[str], text: str = "text", into: str = "secrets") -> DataFrame:
    """Where each text holds secrets, in characters.

    Fixed patterns find assigned passwords and tokens (``assign``), access keys
    (``access``) and long hexadecimal strings (``hex``). A random field tags each token
    as outside, begin or inside of a secret from its shape, the words before and after
    it and the kind of text, and adds what the patterns miss (``tagged``).

    NULL and empty texts have no spans; repeated rows keep their rows; texts of any
    length are read whole. Returns the ``keep`` columns and a struct ``into`` of spans
    (start, end, kind; by start, then by kind as listed here) and masked, the text
    without its secrets, which is NULL where there are none.
    """
    def prepare():
        field = Field.read()

        def compute(texts: pa.Array) -> list:
            raw = text_bytes(texts)
            whole = [t or "" for t in texts.to_pylist()]
            fixed = [pattern_spans(t) for t in whole]
            spans = [list(found) for found in fixed]
            tokens = tokens_of(raw)
            begins = np.cumsum([0, *(len(t) + 1 for t in raw)])
            runs = field.spans(tokens)
            rows = np.searchsorted(tokens.bounds, [first for first, _ in runs], "right") - 1
            for row, tagged in groupby(zip(rows.tolist(), runs), key=lambda pair: pair[0]):
                places = [(tokens.starts[first] - begins[row], tokens.ends[end - 1] - begins[row]) for _, (first, end) in tagged]
                spans[row] += tagged_spans(whole[row], raw[row], places, fixed[row])
            return [[[{"start": a, "end": b, "kind": k} for a, b, k in
                      sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))] for found in spans],
                    list(map(masked, whole, spans))]
        return compute

    span = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
                         T.StructField("kind", T.StringType())])
    fields = T.StructType([T.StructField("spans", T.ArrayType(span)), T.StructField("masked", T.StringType())])
    return map_texts(docs, text, keep, fields, prepare, into)
