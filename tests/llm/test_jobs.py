"""The text jobs on small tables: rows without an id, and the columns that jobs derive."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from llm.texts import sentence
from profitlens.llm import jobs


@pytest.fixture
def folder(spark, tmp_path):
    """Writes tables as Parquet and returns their folder."""
    def write(**tables):
        for name, (rows, schema) in tables.items():
            spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write


def test_benchmark_overlap_without_ids(spark, folder):
    rng = random.Random(8)
    items = [(10, sentence(rng, 30)), (9, sentence(rng, 20)), (3, "")]
    both = f"{items[0][1]} {sentence(rng, 5)} {items[1][1]}"
    docs = [(None, items[0][1]), (None, sentence(rng, 40)), (None, None), (1, both), (1, both), (1, sentence(rng, 9)), (None, items[1][1])]
    path = folder(documents=(docs, "doc_id long, text string"), benchmark=(items, "item_id long, text string"))
    got = Counter((r.doc_id, r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in jobs.benchmark_overlap(spark, path).collect())
    sha = lambda *ids: hashlib.sha256(",".join(ids).encode()).hexdigest()
    assert got == Counter([
        (None, 30, 30, 1, sha("10"), True), (None, 40, 0, 0, sha(), False), (None, 0, 0, 0, sha(), False),
        *[(1, 55, 50, 2, sha("10", "9"), True)] * 2, (1, 9, 0, 0, sha(), False), (None, 20, 20, 1, sha("9"), True)])


def test_line_removal_without_ids(spark, folder):
    """Lines of documents without an id are the earliest, and equal documents without one stay alike."""
    docs = [(5, "a b\nnew"), (None, "a b\nc d\na b"), (None, "a b\nc d\na b"), (6, "c d"), (7, None)]
    path = folder(documents=(docs, "doc_id long, text string"))
    got = Counter((r.doc_id, r.n_removed, r.text) for r in jobs.documents_without_repeated_lines(spark, path).collect())
    assert got == Counter([(5, 1, "new"), *[(None, 1, "a b\nc d")] * 2, (6, 1, ""), (7, 0, None)])
