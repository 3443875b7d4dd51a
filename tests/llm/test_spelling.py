"""Spelling variants against brute force.  All words and texts here are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from retainkit.llm import spelling


def edits(word, letters):
    """Every word one edit away."""
    for i in range(len(word) + 1):
        yield from (word[:i] + c + word[i:] for c in letters)
        if i < len(word):
            yield word[:i] + word[i + 1 :]
            yield from (word[:i] + c + word[i + 1 :] for c in letters)


def expected(texts, times=5):
    runs = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for x in texts for w in re.findall("[A-Za-zÀ-ÿ]+", x or ""))
    n = {w: c for w, c in runs.items() if len(w) >= 6 and c >= 5}
    letters, out = sorted(set("".join(n))), {}
    for word in n:
        near = sorted(n.keys() & set(edits(word, letters)) - {word}, key=lambda w: (-n[w], w))
        form = near[0] if near and n[near[0]] >= times * n[word] else None
        out[word] = [form, len(near)]
    for word, row in out.items():
        root = word
        while out[root][0]:
            root = out[root][0]
        row.append(root)
    return {(w, form, root, n[w], near, n.get(form)) for w, (form, near, root) in out.items()}


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(11)
    base = ["".join(pick.choices("abcé×", k=pick.randrange(6, 9))) for _ in range(150)]
    weighted = [(w, 5 ** pick.randrange(1, 5)) for w in base]
    weighted += [(pick.choice(list(edits(w, "abÉz"))), pick.randrange(5, 40)) for w in base for _ in range(4)]
    weighted += [("chained", 1_000), ("chainedz", 120), ("chainedzz", 20)]
    words = [w.title() if pick.random() < 0.1 and w.isascii() else w for w, n in weighted for _ in range(n)]
    pick.shuffle(words)
    texts = [pick.choice(["  ", "-", "7", ". "]).join(words[i : i + 300]) for i in range(0, len(words), 300)]
    return [*texts, None, "", "x" * 20_000, "short a bc"]


@pytest.mark.parametrize("limit", [20_000, 7])
def test_variants_match_brute_force(spark, texts, limit):
    docs = spark.createDataFrame([(i, x, 1) for i, x in enumerate(texts)], "doc_id bigint, text string, word int").repartition(3)
    got = [tuple(r) for r in spelling.spelling_variants(docs, limit=limit).select("word", "form", "root", "n", "n_near", "form_n").collect()]
    want = expected(texts)
    assert len(got) == len(want) and set(got) == want
    assert any(form and root != form for _, form, root, *_ in want)


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([(1, None), (2, "a b")], "doc_id int, text string")).count() == 0
