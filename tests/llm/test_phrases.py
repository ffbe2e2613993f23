"""Collocations against a plain count, on small made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from assay.llm import phrases
from assay.llm.phrase_trie import PhraseTrie


@pytest.fixture(scope="module")
def rows():
    """Few words, so that phrases repeat; one very common word, odd characters, NULLs and repeated rows."""
    rng = random.Random(2)
    words = ["the"] * 6 + ["Ab", "aB", "é", "x\x1cy", "<|>", "c", "d", "e", "\0", "　"]
    ends = [" "] * 8 + [", ", "\n", "\t ", "..", "  "]
    text = lambda n: "".join(rng.choice(words) + rng.choice(ends) for _ in range(n))
    found = [(text(rng.randint(0, 60)), rng.choice(["en", "de", None])) for _ in range(60)]
    return [*found, found[0], found[0], ("", "en"), (None, "en"), (None, None), (text(4000), "de"), ("x", "fr")]


def expected(rows, longest, least, top):
    counts, total = {}, Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for k in range(1, longest + 1):
                counts.setdefault(lang, Counter()).update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    found = []
    for lang, seen in counts.items():
        known = {p: a for p, a in seen.items() if len(p) > 1 and a >= least}
        inside = lambda p, q: any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
        scored = []
        for p, a in known.items():
            if not any(len(q) > len(p) and 100 * b >= 50 * a and inside(p, q) for q, b in known.items()):
                score, _, l, r = min((10**6 * a * a // (seen[p[:k]] * seen[p[k:]]), k, seen[p[:k]], seen[p[k:]])
                                     for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        found += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s)
                  for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(found)


@pytest.mark.parametrize("longest,top", [(3, 2000), (4, 7)])
def test_collocations_equal_a_plain_count(spark, rows, longest, top):
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(3)
    assert sorted(map(tuple, phrases.collocations(docs, longest=longest, top=top).collect())) == expected(rows, longest, 10, top)


def test_long_texts_are_read_in_pieces(rows, monkeypatch):
    """Pieces of a few words, and a spill after every text."""
    def count():
        counter, found = phrases.PhraseCounter(3, None, np.zeros(0, np.uint64)), Counter()
        for text, lang in rows:
            counter.read((lang or "").encode(), [(text or "").encode()])
            for batch in [*counter.spill(counter.trie.size // 2), *counter.spill()]:
                for r in batch.to_pylist():
                    found[r["lang"], r["prefix"] + r["rest"]] += r["n"]
        return found

    whole = count()
    monkeypatch.setattr(phrases, "READ_BYTES", 20)
    assert count() == whole and len(whole) > 100


def test_no_documents(spark):
    nothing = spark.createDataFrame([], "text string, lang string, phrase string, n int")
    assert phrases.collocations(nothing).collect() == []


def test_common_words_are_dealt_by_two_words(spark, rows):
    texts = spark.createDataFrame(rows, "text string, lang string")
    hot = np.array([phrases.joined_hash(*(np.uint64(phrases.xxhash.xxh64_intdigest(w, 42)) for w in ("de", "the")))])
    runs = lambda codes: {(r.lang, r.phrase): r.n for r in phrases.phrase_counts(texts, 2, None, codes).collect()}
    assert runs(hot) == runs(hot[:0])


def test_trie_bursts_and_spills_sorted_runs():
    rng, trie, seen = random.Random(0), PhraseTrie(burst=8), Counter()
    taken = Counter()
    for _ in range(300):
        batch = [b"".join(rng.randrange(5).to_bytes(4, "big") for _ in range(4)) for _ in range(20)]
        seen.update(batch)
        trie.add(sorted(batch), [1] * len(batch))
        if trie.size > 200:
            keys, counts = trie.spill(100)
            assert keys == sorted(set(keys)) and trie.size <= 100
            taken.update(dict(zip(keys, counts)))
    assert trie.inner
    taken.update(dict(zip(*trie.spill())))
    assert taken == seen and trie.size == 0
