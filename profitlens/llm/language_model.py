"""Scoring documents with an n-gram language model of the rest of the corpus.

The score of a word is how often it follows the words before it, relative to how
often those occur; if it never does, the shorter context counts, at a discount
("stupid backoff").  A document's own n-grams are taken out of the counts before it
is scored: otherwise every text, however odd, would look familiar.

The n-grams are exploded in blocks of documents and dealt out by hash.  Each hash
range keeps its part of the count table and answers every block with how often the
other blocks have the n-grams that it asked for; most occur nowhere else and need no
answer.  Blocks ask for a frequent n-gram once each, so none can crowd a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitlens.session import pinned

DISCOUNT = 0.4
#: Bits of an n-gram's hash that tell it apart within its part of the count table.
GRAM_BITS = 40
BLOCKS = "block long, n_words long, keys array<long>, words binary"
ASKED = "block long, part long, n long, grams binary, counts binary"
ANSWERED = "block long, part long, n long, places binary, others binary"


def pack(numbers: np.ndarray) -> bytes:
    """Non-negative numbers, compressed: first the lowest byte of each, then the next, as far as the largest needs."""
    width = max(1, (int(numbers.max(initial=0)).bit_length() + 7) // 8)
    return zstandard.compress(numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes(), 1)


def unpack(data: bytes, n: int) -> np.ndarray:
    wide = np.zeros((n, 8), np.uint8)
    if n:
        columns = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(-1, n)
        wide[:, :len(columns)] = columns.T
    return wide.view("<u8").ravel()


def text_blocks(docs: DataFrame, block_words: int) -> DataFrame:
    """Rows of (``key``, ``text``) in blocks that end once they have ``block_words`` words.

    ``words`` holds the texts' words, compressed: a space between words, a line feed between texts.
    """
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, done = TaskContext.get().partitionId() << 32, 0
        keys, texts, size = [], [], 0

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([
                pa.array([task + done]), pa.array([size]), pa.array([keys], pa.list_(pa.int64())),
                pa.array([zstandard.compress(b"\n".join(texts), 3)]),
            ], ["block", "n_words", "keys", "words"])

        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = (text.as_py() or "").encode("utf-8", "surrogatepass").split()
                keys.append(key)
                texts.append(b" ".join(words))
                size += len(words)
                if size >= block_words:
                    yield block()
                    done += 1
                    keys, texts, size = [], [], 0
        if keys:
            yield block()

    return docs.select(F.col("key").cast("long"), "text").mapInArrow(gather, BLOCKS)


class Block:
    """The n-grams of some documents: ``grams`` (distinct, sorted) and where each stands."""

    def __init__(self, texts: bytes, order: int):
        words = [text.split() for text in zstandard.decompress(texts).split(b"\n")]
        self.lengths = np.array([len(w) for w in words])
        self.order = order
        doc = np.repeat(np.arange(len(words)), self.lengths)
        self.doc = doc
        word = np.fromiter((xxhash.xxh64_intdigest(w) for ws in words for w in ws), np.uint64, len(doc))
        grams, self.at = [word], [np.arange(len(doc))]
        for n in range(1, order):  # each n-gram joins the one before its last word with that word
            at = np.arange(n, len(doc))
            at = at[doc[at] == doc[at - n]]
            longer = np.zeros(len(doc), np.uint64)
            mixed = (grams[-1][at - 1] * np.uint64(0x9E3779B97F4A7C15)) ^ (word[at] + np.uint64(n))
            longer[at] = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            grams.append(longer)
            self.at.append(at)
        self.grams, self.number = np.unique(np.concatenate([g[at] for g, at in zip(grams, self.at)]), return_inverse=True)

        self.counts = np.bincount(self.number, minlength=len(self.grams))

    def parts(self, part_bits: int) -> Iterator[tuple[int, slice]]:
        """The parts of the count table that hold the n-grams, and which n-grams those are."""
        part = self.grams >> np.uint64(64 - part_bits)
        begin = np.flatnonzero(np.diff(part, prepend=part[:1] + np.uint64(1)))
        for first, last in zip(begin, np.append(begin[1:], len(part))):
            yield int(part[first]), slice(first, last)

    def scores(self, totals: np.ndarray, n_words: int) -> np.ndarray:
        """The mean log10 score of each document's words; NaN without words."""
        doc = np.concatenate([self.doc[at] for at in self.at])
        _, pair, own = np.unique(self.number * len(self.lengths) + doc, return_inverse=True, return_counts=True)
        others = totals[self.number] - own[pair]
        rest = np.maximum(1, n_words - self.lengths[self.doc])
        begin, shorter, score = 0, None, None
        for at in self.at:
            count = np.zeros(len(self.doc))
            count[at] = others[begin:begin + len(at)]
            begin += len(at)
            if score is None:
                score = np.log10(np.maximum(count, 0.5) / rest)  # a word that no other text has counts half
            else:
                seen = at[count[at] > 0]
                score = score + np.log10(DISCOUNT)
                score[np.setdiff1d(np.arange(len(count)), at, assume_unique=True)] -= np.log10(DISCOUNT)  # no such context here
                score[seen] = np.log10(count[seen] / shorter[seen - 1])
            shorter = count
        with np.errstate(invalid="ignore", divide="ignore"):
            return np.bincount(self.doc, score, len(self.lengths)) / self.lengths


def score_documents(docs: DataFrame, order: int = 3, block_words: int = 1_000_000, part_words: int = 2_000_000) -> DataFrame:
    """``key``, ``n_words`` and ``score`` for rows of (``key`` long, ``text``).

    ``score`` is the mean log10 score of a word, higher for more usual text; null
    without words.  ``order`` is the longest n-gram.  Words are separated by ASCII
    white space.  Repeated rows count as separate documents, so copies score high;
    rows without a key are scored like any other.  A task holds one block of about
    ``block_words`` words, or counts of about ``part_words`` n-grams, at a time.
    """
    blocks = pinned(text_blocks(docs, block_words), "text-blocks")
    n_words = blocks.agg(F.sum("n_words")).first()[0] or 0
    part_bits = max(1, (n_words * order // part_words).bit_length())

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for number, words in zip(batch["block"], batch["words"]):
                block = Block(words, order)
                short = (block.grams << np.uint64(part_bits)) >> np.uint64(64 - GRAM_BITS)
                yield pd.DataFrame([
                    (number, part, mine.stop - mine.start, pack(np.diff(short[mine], prepend=np.uint64(0))), pack(block.counts[mine]))
                    for part, mine in block.parts(part_bits)
                ], columns=["block", "part", "n", "grams", "counts"])

    def answer(asked: pd.DataFrame) -> pd.DataFrame:
        lists = [np.cumsum(unpack(g, n)) for g, n in zip(asked["grams"], asked["n"])]
        _, number = np.unique(np.concatenate(lists), return_inverse=True)
        counts = np.concatenate([unpack(c, n) for c, n in zip(asked["counts"], asked["n"])]).astype(np.int64)
        others = np.bincount(number, counts)[number].astype(np.int64) - counts
        found, begin = [], 0
        for block, part, n in zip(asked["block"], asked["part"], asked["n"]):
            mine = others[begin:begin + n]
            begin += n
            places = np.flatnonzero(mine)
            found.append((block, part, len(places), pack(np.diff(places, prepend=0)), pack(mine[places])))
        return pd.DataFrame(found, columns=["block", "part", "n", "places", "others"])

    def score(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        block = Block(rows["words"].iloc[0], order)
        totals, mine = block.counts.copy(), dict(block.parts(part_bits))
        for part, n, places, others in zip(answers["part"], answers["n"], answers["places"], answers["others"]):
            totals[mine[part].start + np.cumsum(unpack(places, n)).astype(np.int64)] += unpack(others, n).astype(np.int64)
        return pd.DataFrame({
            "key": pd.array(list(rows["keys"].iloc[0]), "Int64"), "n_words": block.lengths, "score": block.scores(totals, n_words)})

    texts = blocks.select("block", "keys", "words")
    answers = texts.select("block", "words").mapInPandas(ask, ASKED).groupBy("part").applyInPandas(answer, ANSWERED)
    scored = texts.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(score, "key long, n_words long, score double")
    return scored.withColumn("score", F.when(F.col("n_words") > 0, F.col("score")))
