"""Operators on embeddings, conversations and words, against brute-force versions on small made-up tables."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from profitlens.llm import embeddings, prefix_tree, rows, spelling


def groups(nodes, neighbours):
    """The smallest node that each node can reach."""
    root = {}
    for start in sorted(nodes):
        todo = [start]
        while todo:
            if (node := todo.pop()) not in root:
                root[node] = start
                todo += neighbours[node]
    return root


# Embeddings --------------------------------------------------------------------------

VECTORS = "key long, label int, embedding array<float>, cell string, n int"


def clustered(n: int = 900, dims: int = 24, seed: int = 3) -> list[tuple]:
    """Vectors around some centres at cosines on both sides of the limit, exact copies, and vectors that can't be compared."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(60, dims))
    near = lambda: centres[rng.integers(60)] + rng.normal(size=dims) * rng.choice([0.02, 0.2, 0.3])
    found = [(i, int(rng.integers(2)), near().astype("f4").tolist(), "x", 1) for i in range(n)]
    found += [(n + i, found[5][1], found[5][2], None, None) for i in range(40)]
    odd = [None, [], [0.0] * dims, [None] * dims, [float("nan")] * dims, [float("inf")] + [1.0] * (dims - 1)]
    found += [(2 * n + i, 0, vector, "x", 1) for i, vector in enumerate(odd)]
    huge, tiny = ([x * scale for x in found[7][2]] for scale in (1e36, 1e-36))
    return found + [(3 * n, found[7][1], huge, "x", 1), (3 * n + 1, found[7][1], tiny, "x", 1), (3 * n + 2, None, found[7][2], "x", 1)]


@pytest.mark.parametrize("cell_rows", [40, 5000])
def test_links_between_vectors(spark, cell_rows):
    table = clustered()
    usable = [r for r in table if r[1] is not None and r[2] and None not in r[2] and np.isfinite(r[2]).all() and any(r[2])]
    unit = np.array([r[2] for r in usable], "f4").astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[1] for r in usable])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label) & ~np.eye(len(usable), dtype=bool)
    keys = np.array([r[0] for r in usable])
    expected = {r[0]: (0, r[0]) for r in table}
    root = groups(keys.tolist(), {k: keys[row].tolist() for k, row in zip(keys.tolist(), linked)})
    expected |= {k: (int(n), root[k]) for k, n in zip(keys.tolist(), linked.sum(1))}
    got = {r.key: (r.n_links, r.component) for r in embeddings.near_duplicates(spark.createDataFrame(table, VECTORS), cell_rows=cell_rows).collect()}
    assert got.keys() == expected.keys()
    found, there = sum(n for n, _ in got.values()), int(linked.sum())
    assert 0.995 * there <= found <= there and there > 5000
    assert all(got[k][0] <= expected[k][0] for k in got)
    assert sum(got[k] != expected[k] for k in got) <= 0.02 * len(got)


def test_no_vectors_no_links(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert embeddings.near_duplicates(empty).count() == 0
    alone = spark.createDataFrame([(1, 1, [1.0, 2.0], "x", 1), (None, 1, [1.0, 2.0], "x", 1), (3, 1, None, "x", 1)], VECTORS)
    assert sorted(embeddings.near_duplicates(alone).collect(), key=str) == [(1, 1, 1), (3, 0, 3), (None, 1, 1)]


# Conversations -------------------------------------------------------------------------

TURNS = "conv long, turn int, role string, text string, depth int, name string"


def tree_by_hand(talks: dict[int, tuple]) -> dict[tuple, tuple]:
    members = {}
    for conv, turns in sorted(talks.items()):
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv)
    below = {s: [x for x in members if len(x) == len(s) + 1 and x[:-1] == s] for s in members}

    def total(s):
        own = (len(members[s]) - 1) * len(s[-1][1].split()) if s else 0
        parts = [total(x) for x in below[s]]
        return sum(n for n, _ in parts) or 1, own + sum(n for _, n in parts)

    return {
        (members[s][0], len(s)): (members[s[:-1]][0] if s else None, len(members[s]), len(below[s]), *total(s)) for s in members
    }


def test_tree_of_beginnings(spark):
    """Made-up chats that share beginnings, one of them long, some without a role or text, one with turns that repeat."""
    rng = random.Random(4)
    talks = {conv: tuple((rng.choice("ab"), rng.choice(["x", "y z", ""])) for _ in range(rng.randint(1, 6))) for conv in range(-5, 120)}
    talks[200] = tuple(("a", "x") for _ in range(37))
    talks[201] = talks[200][:20] + (("b", "w w"),) + talks[200][:9]
    table = [(c, i if i else None, r or None, t or None, 1, "x") for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    table.append((None, 1, "a", "x", 1, "x"))
    rng.shuffle(table)
    talks |= {300: (), 301: ()}
    tree = prefix_tree.prefix_tree(spark.createDataFrame(table, TURNS), spark.createDataFrame([(c,) for c in (1, 300, 301, None)], "conv long"))
    nodes = {(r.conv, r.depth): (r.parent, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens) for r in tree.nodes.collect()}
    assert nodes == tree_by_hand(talks)
    ends = {r.conv: (r.first, r.depth) for r in tree.ends.collect()}
    assert ends == {c: (min(d for d, other in talks.items() if other[:len(turns)] == turns), len(turns)) for c, turns in talks.items()}


def test_tree_without_conversations(spark):
    tree = prefix_tree.prefix_tree(spark.createDataFrame([], TURNS))
    assert tree.nodes.count() == tree.ends.count() == 0


def test_digests_of_ordered_values(spark):
    table = [(i % 3 if i % 5 else None, i * 7 % 1000) for i in range(1000)]
    expected = {}
    for group, value in sorted(table, key=lambda r: r[1]):
        expected.setdefault(group, []).append(str(value))
    got = {r.k: r.sha256 for r in rows.listed_digests(spark.createDataFrame(table, "k long, v long"), ["k"], "v").collect()}
    assert {None if k is None or k != k else int(k): v for k, v in got.items()} == {
        k: hashlib.sha256(",".join(v).encode()).hexdigest() for k, v in expected.items()}


# Words -----------------------------------------------------------------------------------


def near(a: str, b: str) -> bool:
    """By the usual table of edit distances."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1] == 1


@pytest.mark.parametrize("shelf_rows", [20, 50_000])
def test_forms_of_words(spark, shelf_rows):
    """Made-up words with random edits, in letters with and without accents."""
    rng = random.Random(8)
    words = {"".join(rng.choices("entiarshéÿß", k=rng.randint(6, 12))) for _ in range(40)} | {"a" * 300, "a" * 301}
    for word in list(words):
        for _ in range(8):
            at = rng.randrange(len(word) - 1)
            word = word[:at] + rng.choice(["", "e", "ü", "en"]) + word[at + rng.randint(0, 1):]
            words.add(word)
    n = {w: int(5 * rng.paretovariate(0.4)) for w in words}
    around = {w: [x for x in words if abs(len(x) - len(w)) < 2 and near(w, x)] for w in words}
    best = {w: min(xs, key=lambda x: (-n[x], x), default=None) for w, xs in around.items()}
    form = {w: b if b and n[b] >= 5 * n[w] else None for w, b in best.items()}

    def root(word):
        while form[word]:
            word = form[word]
        return word

    got = spelling.variants(spark.createDataFrame(list(n.items()), "word string, n long"), shelf_rows=shelf_rows).collect()
    assert len(got) == len(words) and any(form.values())
    for r in got:
        assert (r.form, r.root, r.n, r.n_near, r.form_n) == (form[r.word], root(r.word), n[r.word], len(around[r.word]), n.get(form[r.word]))


def test_words_of_texts(spark):
    texts = ["Straße ÉCOLE x-ray中abcdef", None, "", "abcdef ABCDEF", "abcdefg " * 30]
    docs = spark.createDataFrame([(t, "w") for t in texts], "text string, word string")
    expected = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    got = docs.select(F.explode(spelling.letter_runs(F.col("text"))).alias("word")).groupBy("word").count().collect()
    assert {r.word: r["count"] for r in got} == expected
    found = spelling.spelling_variants(docs, least_n=3, times=10).collect()
    assert [(r.word, r.form, r.n) for r in sorted(found)] == [("abcdef", "abcdefg", 3), ("abcdefg", None, 30)]
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
