"""Page text, periodic runs and importance sampling against brute-force versions, on rows made up here."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from paysignal.llm import importance, page_text, periodic_runs
from paysignal.llm.labelled_pages import labelled_pages


@pytest.fixture(scope="module")
def model():
    return page_text.fit()


PAGES = {
    "<nav><a href=x>Home</a></nav><article><h1>A &amp; B</h1><p>One\n two.<p>Three <b>fo</b>ur.</article><footer>&copy; Us</footer>": "A & B\n\nOne two.\n\nThree four.",
    "<body><article><p><b>Never closed.<br><p>The next.</p><script>var t='</p>';</script></article><div class=ad>Buy now.</div>": "Never closed.\n\nThe next.",
    "<article><p>Kept text of the page.</p><aside><h3>See also</h3><p>Not this.</p></aside><p>More text of it.</p></article>": "Kept text of the page.\n\nMore text of it.",
    "<div class=sidebar><p>Only a sidebar here.</p></div>": "",
    "": "",
    "</p></b></article>": "",
}


def test_main_text(spark, model):
    rows = [(i, None, html, "theirs") for i, html in enumerate([*PAGES, None])]
    found = page_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string, text string"), model)
    assert found.columns == ["page_id", "url", "text"]
    assert [r.text for r in found.orderBy("page_id").collect()] == [*PAGES.values(), ""]


def test_deep_page(model):
    assert model.texts(["<div>" * 3000 + "<article><p>Deep down there is some text.</p></article>"]) == ["Deep down there is some text."]


def test_held_out_pages(model):
    """Labels of running text on pages that the model wasn't fitted to."""
    right = total = 0
    for page in labelled_pages(100, seed=11):
        tree = page_text.PageTree(page).nodes
        chance, _ = page_text.Forest([tree], model.known).marginals(model.weights, model.links)
        texts = [(node.label, p > 0.5) for node, p in zip(tree, chance) if node.text]
        right, total = right + sum(a == b for a, b in texts), total + len(texts)
    assert right > 0.97 * total


def test_messages_give_exact_marginals(model):
    """Against the sum over all labellings of a small tree."""
    tree = page_text.PageTree("<div><p>Some text here.</p><ul><li><a href=x>link</a></ul></div>").nodes
    forest = page_text.Forest([tree], model.known)
    own = np.bincount(forest.owner, model.weights[forest.feature], len(tree))
    total = np.zeros(len(tree) + 1)
    for states in np.ndindex(*[2] * len(tree)):
        links = sum(model.links[int(not n.tag), states[n.parent], s] for n, s in zip(tree[1:], states[1:]))
        total += math.exp(own @ states + links) * np.array([*states, 1])
    assert np.allclose(forest.marginals(model.weights, model.links)[0], total[:-1] / total[-1])


def all_runs(words):
    found = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            stretch = words[start:end]
            smaller = any(stretch[q:] == stretch[:-q] for q in range(1, period))
            if end - start >= max(24, 3 * period) and not smaller:
                found.append((start, end - start, period))
            start = max(start + 1, end - period + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_periodic_runs(spark):
    draw = random.Random(4)
    texts = [None, "", " \n", "é x " * 30, "a " * 5000 + "b", "a " * 23, "a " * 24]
    for _ in range(150):
        parts = [[draw.choice("abcd") for _ in range(draw.randint(1, 12))] * draw.randint(1, 9) for _ in range(4)]
        texts.append(draw.choice([" ", "\t \n"]).join(w for part in parts for w in part[: draw.randint(1, 90)]))
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    for r in periodic_runs.periodic_runs(docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")
        runs = all_runs(words)
        assert [tuple(run) for run in r.runs] == runs
        best = max(runs, key=lambda run: (run[1] / run[2], -run[0], -run[2]), default=None)
        assert (tuple(r.strongest) if r.strongest else None) == best
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0


def test_checksums_of_spans():
    data = np.frombuffer(random.Random(1).randbytes(5000), np.uint8)
    starts, lengths = np.array([0, 5, 100, 7, 0, 1000, 64, 4999]), np.array([1, 64, 65, 200, 5000, 128, 4, 1])
    expected = [zlib.crc32(data[a : a + n].tobytes()) for a, n in zip(starts, lengths)]
    assert importance.crc32(data, starts, lengths).tolist() == expected


@pytest.mark.parametrize("longest", [1, 2])
def test_importance_sample(spark, longest):
    draw = random.Random(6)
    words = ["alpha", "BETA", "gamma1", "été", "x" * 200, "the", "of"]
    texts = [None, "", "--", *(draw.choice([" ", "-"]).join(draw.choices(words, k=draw.randint(5, 60))) for _ in range(120))]
    wanted = ["alpha alpha beta", None, "gamma1 of"]

    def features(text):
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(own[i : i + n]) for n in range(1, longest + 1) for i in range(len(own) - n + 1)]
        return len(own), [zlib.crc32(run.encode()) % 10_000 for run in runs]

    s, t = (Counter(b for text in rows for b in features(text)[1]) for rows in (texts, wanted))
    expected = {}
    for i, text in enumerate(texts):
        n, own = features(text)
        size = s.total() + 10_000, t.total() + 10_000
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * size[0] / ((s[b] + 1) * size[1]))) for b in own)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        expected[i] = (n, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))
    able = sorted((i for i in expected if expected[i][0] >= 20), key=lambda i: (-expected[i][3], i))
    ranks = {i: k for k, i in enumerate(able[: len(able) // 10], 1)}

    docs = spark.createDataFrame([(i, t, "theirs") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    target = spark.createDataFrame([(t,) for t in wanted], "text string")
    found = {r.doc_id: r for r in importance.resample(docs, target, longest=longest).collect()}
    assert {i: (r.n_words, r.n_features, r.weight, r.score) for i, r in found.items()} == expected
    assert {i: r["rank"] for i, r in found.items() if r["rank"]} == ranks
    assert importance.resample(docs.limit(0), target).count() == 0
