"""Manifest, benchmark passages and lexical search against plain Python."""

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest

from salesflow.llm import contamination, manifest, search
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, position int, words int"


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def words_of(text):
    return WORD.findall(lowered(text or ""))


def made_items():
    r = random.Random(8)
    texts = [" ".join(r.choice("Alpha beta, gamma delta; of the x1 é ünü".split()) for _ in range(n)) for n in (30, 25, 12, 10, 9, 4, 1)]
    return [*enumerate(texts), (7, texts[0]), (8, None), (9, "!?"), (10, ""), (0, texts[2])]


def made_docs():
    r, items = random.Random(9), [t for _, t in made_items() if t]
    texts = [None, "", "!", "unique words only here"]
    for n in range(60):
        parts = [" ".join(r.choice("alpha beta gamma delta of the other more yet".split()) for _ in range(r.randrange(30))) for _ in range(3)]
        texts.append(" ".join(x for p in parts for x in (p, r.choice(items).upper() if n % 2 else "")))
    texts += texts[-3:]
    return [(3 * i + 1 if i else None, text, None if i % 5 else "en", (None, "a", "é", "", "b")[i % 5 % (i % 4 + 1)], i if i % 3 else None, "x", 1, 2)
            for i, text in enumerate(texts)]


def hashed(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(doc, text):
    doc_id, _, lang, source, n_chars = doc[:5]
    return hashed(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def tree_paths(leaves):
    """Root of a list of digests, and the (before, after) siblings of each on the way up."""
    paths, places = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for path, i in zip(paths, places):
            path.append((leaves[i // 16 * 16:i], leaves[i + 1:i // 16 * 16 + 16]))
        leaves = [hashed(*leaves[i:i + 16]) for i in range(0, len(leaves), 16)]
        places = [i // 16 for i in places]
    return leaves[0], paths


def expected_manifest(docs):
    sources = collections.defaultdict(list)
    for doc in docs:
        sources[doc[3]].append(((doc[0] is not None, doc[0]), leaf(doc, doc[1]), doc))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {name: tree_paths([x[1] for x in sorted(sources[name], key=lambda x: x[:2])]) for name in names}
    root, uppers = tree_paths([trees[name][0] for name in names])
    out = []
    for name, upper in zip(names, uppers):
        for (_, own, doc), path in zip(sorted(sources[name], key=lambda x: x[:2]), trees[name][1]):
            text = doc[1]
            if doc[0] is not None and zlib.crc32(str(doc[0]).encode()) % 5 == 0 and text is not None:
                text = lowered(text)
            folded = leaf(doc, text)
            for a, b in path + upper:
                folded = hashed(*a, folded, *b)
            proof = hashed(*(x for a, b in path + upper for x in a + b))
            out.append((doc[0], own, trees[name][0], root, proof, folded, folded == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("height", [1, 3])
def test_manifest(spark, height):
    # With blocks of one level, trees span several blocks.
    docs = made_docs() + [(1000 + i, f"Text {i}", None, "large", i, "x", 1, 2) for i in range(700 if height == 1 else 0)]
    tampered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    got = manifest.corpus_manifest(spark.createDataFrame(docs, SCHEMA).repartition(3), tampered, height).collect()
    assert sorted(map(tuple, got), key=str) == expected_manifest(docs)
    assert {r.verified for r in got} == {True, False}
    assert manifest.corpus_manifest(spark.createDataFrame([], SCHEMA)).count() == 0


def test_addresses_fill_a_tree_in_whole_parts():
    for levels in (1, 2, 3, 4):
        depths = [manifest.address(levels, d, np.arange(16 ** d)) for d in range(levels)]
        assert sorted(np.concatenate(depths).tolist()) == list(range(manifest.cells(levels))) and depths[0][0] == 0
    # Below the cut of a four-level tree, a node lies beside its children.
    assert [int(manifest.address(4, 3, i) - manifest.address(4, 2, i // 16)) for i in (0, 15, 16, 4095)] == [1, 16, 1, 16]


@pytest.mark.parametrize("block_words", [10 ** 6, 30])
def test_benchmark_passages(spark, block_words):
    windows = collections.defaultdict(set)
    for item_id, text in made_items():
        words = words_of(text)
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows[tuple(words[i:i + size])].add(str(item_id))
    expected = []
    for doc_id, text, *_ in made_docs():
        words, hit, items = words_of(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if own := windows.get(tuple(words[i:i + size])):
                    hit.update(range(i, i + size))
                    items |= own
        expected.append((doc_id, len(words), len(hit), len(items), hashed(",".join(sorted(items))), bool(hit)))
    docs, items = spark.createDataFrame(made_docs(), SCHEMA).repartition(3), spark.createDataFrame(made_items(), "item_id long, text string")
    got = contamination.find_benchmark_passages(docs, items, block_words).collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    if block_words == 30:
        assert not contamination.find_benchmark_passages(docs, items.limit(0)).filter("contaminated").count()
        assert contamination.find_benchmark_passages(docs.limit(0), items).count() == 0


@pytest.mark.parametrize("block_words", [8000, 30])
def test_search_equals_scoring_every_document(spark, block_words):
    counts = [(doc_id, collections.Counter(words_of(text))) for doc_id, text, *_ in made_docs()]
    n_docs, length = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    expected = []
    for item_id, text in made_items():
        scores = []
        for doc_id, own in counts:
            m = 25 + 75 * own.total() * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in c for _, c in counts) + 1)))
                        * (10 ** 9 * own[t] // (1000 * own[t] + 8 * m)) for t in words_of(text))
            scores.append((-score, doc_id is None, doc_id))
        best = [x for x in sorted(scores, key=lambda x: (x[0], x[1], x[2] or 0)) if x[0]][:10]
        expected += [(item_id, i + 1, doc_id, -score) for i, (score, _, doc_id) in enumerate(best)]
    docs, items = spark.createDataFrame(made_docs(), SCHEMA).repartition(3), spark.createDataFrame(made_items(), "item_id long, text string")
    got = search.rank_documents(docs, items, block_words).collect()
    assert sorted(map(tuple, got)) == sorted(expected) and len(expected) > 50
    if block_words == 30:
        assert search.rank_documents(docs, items.limit(0)).count() == 0 == search.rank_documents(docs.limit(0), items).count()


def test_ball_tree_leaves_out_what_cannot_win():
    r = np.random.default_rng(1)
    centres = r.integers(0, 10 ** 6, (40, 30)) * (r.random((40, 30)) < 0.2)
    rows = np.repeat(centres, 50, axis=0) + r.integers(0, 50, (2000, 30))
    tree, terms, weights = search.BallTree(rows.astype(np.float32)), np.array([3, 7, 9]), np.array([900.0, 40.0, 7.0])
    visited, nodes = [], tree.nodes

    class Watched(list):
        def __getitem__(self, i):
            visited.append(i)
            return nodes[i]

    tree.nodes = Watched(nodes)
    best = []
    tree.search(terms, weights, np.arange(2000), best)
    scores = rows[:, terms] @ weights.astype(int)
    assert sorted(best, reverse=True) == sorted(((int(s), -i) for i, s in enumerate(scores)), reverse=True)[:10]
    assert len(set(visited)) < len(nodes)
