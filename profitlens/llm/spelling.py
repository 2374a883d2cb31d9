"""Grouping spelling variants with a trie over letter counts.

One inserted, deleted or replaced letter changes how often letters occur by one too
few, one too many, or both.  Words are therefore arranged by their counts of successive
letter groups, a level of the trie for each group.  The search for a word goes down
that trie depth first and may once take a branch with one letter less and once one with
a letter more.  Words reached that way are compared letter by letter.

Every pair is found from one side only: the first branch that differs has to be the one
with a letter less.  The upper levels of the trie deal the words out to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profitlens.llm import shelves
from profitlens.session import pinned

#: The letter groups from the top of the trie down.  Frequent letters stand alone and first, so that few branches stay open.
GROUPS = ("e", "n", "t", "i", "a", "r", "s", "h", "o", "d", "l", "u", "c", "g", "mw", "bp", "fkv", "jqxyz")
#: How many of these levels deal words out to tasks.  They are single letters; letters that no group names share the levels below.
UPPER = 4
_GROUP_OF = np.array([
    next((k for k, group in enumerate(GROUPS) if chr(code) in group), UPPER + code % (len(GROUPS) - UPPER)) for code in range(256)])


def letter_runs(text: Column) -> Column:
    """The runs of Latin letters (up to U+00FF) in a text, with A to Z in lower case; null has none."""
    capitals = "".join(map(chr, range(65, 91)))
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), capitals, capitals.lower()), F.lit("[a-zÀ-ÿ]+"), 0)


def vocabulary(words: DataFrame, least_letters: int = 6, least_n: int = 5) -> DataFrame:
    """``word`` and ``n`` for the words of some length that occur often enough, from one row (``word``) per occurrence."""
    return words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_n)


def one_edit(a: bytes, b: bytes) -> bool:
    """Whether two different words differ by one inserted, deleted or replaced letter."""
    a, b = (a, b) if len(a) >= len(b) else (b, a)
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    return a[same + 1:] == (b[same + 1:] if len(a) == len(b) else b[same:])


class Trie:
    """Words by their letter counts; a node is known by its parent and one count."""

    def __init__(self, counts: np.ndarray):
        self.order = np.lexsort(counts.T[::-1])
        self.levels, node = [], np.zeros(len(counts), np.int64)
        for count in counts[self.order].T:
            keys, node = np.unique((node << 32) + count, return_inverse=True)
            self.levels.append(keys)
        self.ends = np.r_[0, np.cumsum(np.bincount(node))]

    def near(self, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
        """(question, word, whether all counts are equal) for words within the budget, for many questions at a time."""
        def down(level: int, asks: np.ndarray, node: np.ndarray, less: bool, more: bool):
            if level == len(self.levels):
                n = self.ends[node + 1] - self.ends[node]
                words = np.repeat(self.ends[node] - np.cumsum(n) + n, n) + np.arange(n.sum())
                yield np.repeat(asks, n), self.order[words], not less
                return
            keys = self.levels[level]
            for step in (0, *[-1] * (not less), *[1] * (less and not more)):
                child = (node << 32) + counts[asks, level] + step
                at = np.minimum(np.searchsorted(keys, child), len(keys) - 1)
                if (hit := keys[at] == child).any():
                    yield from down(level + 1, asks[hit], at[hit], less or step < 0, more or step > 0)

        return down(0, np.arange(len(counts)), np.zeros(len(counts), np.int64), False, False)


class _Words:
    """A batch of words, the most frequent first (then by letters), so that the first of several is the one to prefer."""

    def __init__(self, table: pa.Table | pa.RecordBatch):
        table = table.sort_by([("n", "descending"), ("word", "ascending")])
        self.names, self.n, self.node = table["word"], np.asarray(table["n"]), np.asarray(table["node"])
        self.letters = [w.encode("latin-1") for w in self.names.to_pylist()]
        self.lengths = np.fromiter(map(len, self.letters), np.int64)
        codes = _GROUP_OF[np.frombuffer(b"".join(self.letters), np.uint8)]
        rows = np.repeat(np.arange(len(self.letters)), self.lengths)
        self.counts = np.bincount(rows * len(GROUPS) + codes, minlength=len(self.letters) * len(GROUPS)).reshape(-1, len(GROUPS))
        eight = lambda words: np.frombuffer(b"".join(w[:8].ljust(8, b"\0") for w in words), "<u8")
        self.first, self.last = eight(self.letters), eight(w[:-9:-1] for w in self.letters)


def _search(members: pa.Table):
    known = _Words(members)
    trie = Trie(known.counts)

    def ask(run: pa.RecordBatch) -> pa.RecordBatch:
        words = _Words(run)
        found = [np.zeros((0, 2), np.int64)]
        for i, j, equal in trie.near(words.counts):
            if equal:
                own = words.node[i] < known.node[j]
                i, j = i[own], j[own]
            # letters in common at the start and at the end, up to eight each: one edit leaves all others
            common = sum(np.bitwise_count((x & -x) - np.uint64(1)) // 8 for x in (words.first[i] ^ known.first[j], words.last[i] ^ known.last[j]))
            likely = common >= np.minimum(np.maximum(words.lengths[i], known.lengths[j]) - 1, 8)
            i, j = i[likely], j[likely]
            near = np.fromiter((one_edit(words.letters[a], known.letters[b]) for a, b in zip(i.tolist(), j.tolist())), bool, len(i))
            found.append(np.c_[i[near], j[near]])
        i, j = np.concatenate(found).T
        parts = []
        for mine, own, others, theirs in ((words, i, known, j), (known, j, words, i)):
            best = np.full(len(mine.n), len(others.n))
            np.minimum.at(best, own, theirs)
            some = np.flatnonzero(best < len(others.n))
            parts.append(pa.table({
                "word": mine.names.take(pa.array(some)), "n_near": np.bincount(own, minlength=len(mine.n))[some],
                "best_n": others.n[best[some]], "best": others.names.take(pa.array(best[some]))}))
        return pa.concat_tables(parts).combine_chunks().to_batches(max_chunksize=None)[0] if len(i) else pa.RecordBatch.from_pylist([], parts[0].schema)

    return ask


def variants(words: DataFrame, times: int = 5, shelf_rows: int = 50_000) -> DataFrame:
    """The usual form of each word, for rows of unique (``word``, ``n``).

    Words are near if they differ by exactly one letter.  ``form`` is the near word of
    largest ``n`` (ties: the first by letters) if that is ``times`` the word's own or
    more, else null, and ``form_n`` its ``n``.  ``root`` is where following forms ends,
    the word itself if it has none.  ``n_near`` counts near words.
    """
    words = pinned(words.select("word", "n").withColumn("node", F.monotonically_increasing_id()), "vocabulary")
    counts = [F.length("word") - F.length(F.replace("word", F.lit(group), F.lit(""))) for group in GROUPS[:UPPER]]
    branch = lambda less=None, more=None: F.concat_ws("/", *(
        (count + ((k == more) - (k == less))).cast("string") for k, count in enumerate(counts)))
    branches = [branch(), *map(branch, range(UPPER)), *(branch(i, j) for i, j in combinations(range(UPPER), 2))]
    near = shelves.answered(
        words.withColumn("place", branch()), words.withColumn("place", F.explode(F.array(*branches))), "word", _search,
        "word string, n_near long, best_n long, best string", shelf_rows)
    near = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("best_n")).alias("n"), "best")).alias("best"))
    usual = -F.col("best.n") >= times * F.col("n")
    named = pinned(words.drop("node").join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("best.best")).alias("form"), F.when(usual, -F.col("best.n")).alias("form_n")), "word-forms")
    return named.join(_roots(named), "word", "left").withColumn("root", F.coalesce("root", "word"))


def _roots(named: DataFrame) -> DataFrame:
    """``word`` and ``root`` for words with a form.  Each pass doubles how far a word has followed its forms."""
    links, left = named.where("form is not null").select("word", F.col("form").alias("root")), 1
    while left:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = pinned(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "word-roots")
        left = links.where("next is not null").count()
        links = links.drop("next")
    return links


def spelling_variants(docs: DataFrame, least_letters: int = 6, least_n: int = 5, times: int = 5) -> DataFrame:
    """``variants`` of the words in the column ``text`` of all ``docs``; null and empty texts have none."""
    return variants(vocabulary(docs.select(F.explode(letter_runs(F.col("text"))).alias("word")), least_letters, least_n), times)
