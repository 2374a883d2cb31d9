"""Finding benchmark passages in training text with a positional inverted index.

``build_index`` stores the training words as segments.  A segment covers some
hundred documents and lists, for every word, the places where it stands.  A
phrase is found by taking the places of its rarest word and keeping those where
the other words stand at the right distance; most phrases need a single short
list, since one of their words is rare or absent.  Segments are independent rows
of a table, so the search needs no shuffle, and segments of new documents can be
added to an older index.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profitlens.llm.rows import packed, text_id
from profitlens.session import pinned

#: Lower-cases A-Z and turns every ASCII character that is no letter or digit into a space.
WORD_BYTES = bytes(
    b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower()
)
INDEX = "keys array<{key}>, starts binary, terms binary, offsets binary, places binary"
MATCHES = "key {key}, item_id long, kind string, first long, last long"


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


def hashes(terms: Iterable[bytes]) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(t) for t in terms), dtype=np.uint64)


def _segment(keys: list[int], texts: list[list[bytes]]) -> dict:
    """Places count through the segment, with one left free between documents."""
    starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for t in texts for w in t), dtype=np.int64)
    at = np.delete(np.arange(starts[-1]), starts[1:] - 1)
    terms = hashes(numbers)
    order = np.argsort(terms)
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    by_term = np.argsort(rank[ids], kind="stable")
    offsets = np.concatenate([[0], np.cumsum(np.bincount(rank[ids], minlength=len(order)))])
    places = np.diff(at[by_term], prepend=0).astype(np.int32)  # differences compress well
    return {
        "keys": keys, "starts": starts.astype(np.int32).tobytes(), "terms": terms[order].tobytes(),
        "offsets": offsets.astype(np.int32).tobytes(), "places": places.tobytes(),
    }


def build_index(rows: DataFrame, segment_words: int = 1_000_000) -> DataFrame:
    """The stored index of ``rows`` with columns ``key`` (of any type, may be null) and ``text``.

    A segment ends once it has ``segment_words`` words; a longer text has one of its own.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, texts, size = [], [], 0
        for batch in batches:
            schema = pa.schema([("keys", pa.list_(batch.schema.field(0).type)), *((n, pa.binary()) for n in ("starts", "terms", "offsets", "places"))])
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                keys.append(key)
                texts.append(words(text.as_py()))
                size += len(texts[-1])
                if size >= segment_words:
                    yield pa.RecordBatch.from_pylist([_segment(keys, texts)], schema=schema)
                    keys, texts, size = [], [], 0
        if keys:
            yield pa.RecordBatch.from_pylist([_segment(keys, texts)], schema=schema)

    return pinned(rows.select("key", "text").mapInArrow(build, INDEX.format(key=rows.schema["key"].dataType.simpleString())), "word-index")


def _key_type(index: DataFrame) -> str:
    return index.schema["keys"].dataType.elementType.simpleString()


class Segment:
    """One row of the index, opened for searching."""

    def __init__(self, row: dict):
        self.keys = row["keys"]
        self.starts = np.frombuffer(row["starts"], np.int32)
        self.terms = np.frombuffer(row["terms"], np.uint64)
        self.offsets = np.frombuffer(row["offsets"], np.int32)
        self.places = np.cumsum(np.frombuffer(row["places"], np.int32), dtype=np.int64)

    def find(self, terms: np.ndarray) -> np.ndarray:
        """The number of each term, -1 where the segment doesn't have it."""
        if not len(self.terms):
            return np.full(terms.shape, -1)
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return np.where(self.terms[at] == terms, at, -1)

    def places_of(self, number: int) -> np.ndarray:
        return self.places[self.offsets[number]:self.offsets[number + 1]]

    def phrase(self, numbers: np.ndarray) -> np.ndarray:
        """Where the phrase begins: the lists of its words, shifted to its start, intersected."""
        length = self.offsets[numbers + 1] - self.offsets[numbers]
        found = None
        for i in np.argsort(length, kind="stable"):
            listed = self.places_of(numbers[i]) - i
            if found is None:
                found = listed
            else:
                at = np.minimum(np.searchsorted(listed, found), len(listed) - 1)
                found = found[listed[at] == found]
            if not len(found):
                break
        return found

    def near(self, numbers: np.ndarray, span: int) -> np.ndarray:
        """First and last place of stretches of ``span`` words or less that hold all the terms."""
        lists = sorted((self.places_of(n) for n in numbers), key=len)
        rare = lists[0]
        for places in lists[1:]:
            at = np.minimum(np.searchsorted(places, rare - span + 1), len(places) - 1)
            rare = rare[np.abs(places[at] - rare) < span]
        begin = np.unique(rare[:, None] - np.arange(span))
        begin = begin[begin <= min(places[-1] for places in lists)]
        following = np.array([places[np.searchsorted(places, begin)] for places in lists])
        found = np.stack([following.min(axis=0), following.max(axis=0)], axis=1)
        docs = np.searchsorted(self.starts, found, side="right")
        return found[(found[:, 1] - found[:, 0] < span) & (docs[:, 0] == docs[:, 1])]

    def document(self, place: int) -> int:
        return int(np.searchsorted(self.starts, place, side="right")) - 1


def _windows(item_words: list[bytes], window: int) -> np.ndarray:
    terms = hashes(item_words)
    return np.lib.stride_tricks.sliding_window_view(terms, min(window, len(terms)))


def _blocks(items: DataFrame, most_words: int) -> Iterator[list[tuple[int | None, list[bytes]]]]:
    """The test items in blocks of bounded size, read one after another."""
    block, size = [], 0
    for row in items.select("item_id", "text").toLocalIterator():
        if found := words(row.text):
            block.append((row.item_id, found))
            size += len(found)
        if size >= most_words:
            yield block
            block, size = [], 0
    if block:
        yield block


def _rarest_first(index: DataFrame, block: list[tuple[int | None, list[bytes]]]) -> np.ndarray:
    """The distinct terms of a block of items, those with the fewest places in the whole index first."""
    terms = np.unique(hashes({w for _, item_words in block for w in item_words}))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                listed, n = np.frombuffer(row["terms"], np.uint64), np.diff(np.frombuffer(row["offsets"], np.int32))
                _, term, at = np.intersect1d(terms, listed, assume_unique=True, return_indices=True)
                yield pa.RecordBatch.from_arrays([pa.array(term, pa.int64()), pa.array(n[at].astype(np.int64))], ["term", "n"])

    found = index.select("terms", "offsets").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    n_places = np.zeros(len(terms), np.int64)
    n_places[found["term"].to_numpy()] = found["n"].to_numpy()
    return terms[np.argsort(n_places, kind="stable")]


def _rarest(windows: np.ndarray, rarest_first: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` rarest terms of each window as places in ``rarest_first``, equal choices once.

    Windows with fewer distinct terms are filled up with the length of ``rarest_first``.
    """
    order = np.argsort(rarest_first)
    ranks = np.sort(order[np.searchsorted(rarest_first, windows, sorter=order)], axis=1)
    ranks[:, 1:][ranks[:, 1:] == ranks[:, :-1]] = len(rarest_first)
    return np.unique(np.sort(ranks, axis=1)[:, :n], axis=0)


def _searcher(block: list[tuple[int | None, list[bytes]]], window: int, rarest_first: np.ndarray | None, near_terms: int, span: int) -> Callable:
    """A function for ``mapInArrow`` that looks up a block of items in each segment."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = [(item, _windows(w, window)) for item, w in block]
        rare = [(item, _rarest(grid, rarest_first, near_terms)) for item, grid in phrases] if near_terms else []
        for batch in batches:
            schema = pa.schema([
                ("key", batch.schema.field("keys").type.value_type), ("item_id", pa.int64()), ("kind", pa.string()), ("first", pa.int64()), ("last", pa.int64())])
            for row in batch.to_pylist():
                segment, out = Segment(row), []
                for item, grid in phrases:
                    numbers = segment.find(grid)
                    starts = [segment.phrase(n) for n in numbers[(numbers >= 0).all(axis=1)]]
                    if starts and len(at := np.unique(np.concatenate(starts))):
                        # overlapping occurrences of one item form a single stretch
                        gaps = np.flatnonzero(np.diff(at) > grid.shape[1]) + 1
                        for run in np.split(at, gaps):
                            out.append((item, "phrase", int(run[0]), int(run[-1]) + grid.shape[1] - 1))
                known = np.append(segment.find(rarest_first), -2) if near_terms else None
                for item, choices in rare:
                    numbers = known[choices]
                    stretches = [segment.near(n[n >= 0], span) for n in numbers[(numbers != -1).all(axis=1)]]
                    if stretches and len(at := np.unique(np.concatenate(stretches), axis=0)):
                        gaps = np.flatnonzero(at[1:, 0] > np.maximum.accumulate(at[:-1, 1])) + 1
                        for run in np.split(at, gaps):
                            out.append((item, "near", int(run[0, 0]), int(run[:, 1].max())))
                if out:
                    docs = [segment.document(first) for _, _, first, _ in out]
                    yield pa.RecordBatch.from_pylist([
                        {"key": segment.keys[d], "item_id": item, "kind": kind, "first": first - int(segment.starts[d]), "last": last - int(segment.starts[d])}
                        for d, (item, kind, first, last) in zip(docs, out)
                    ], schema=schema)

    return search


def matches(index: DataFrame, items: DataFrame, window: int = 13, near_terms: int = 8, span: int = 26, block_words: int = 2_000_000) -> DataFrame:
    """Where the index holds passages of ``items`` (``item_id``, ``text``): key, item_id, kind, first, last.

    ``phrase``: ``window`` consecutive words of an item, or all words of a shorter one;
    overlapping occurrences of one item are joined.  ``near``: the ``near_terms`` words
    of such a passage that are rarest in the index, in any order within ``span`` words
    (0 turns this off), which also finds passages with reordered or inserted words.
    ``first`` and ``last`` count the words of the document from 0.  Items without
    words match nothing.  The items go to the executors in blocks of ``block_words``
    words, so their memory is bounded however many there are.
    """
    schema = MATCHES.format(key=_key_type(index))
    found = [
        index.mapInArrow(_searcher(block, window, _rarest_first(index, block) if near_terms else None, near_terms, span), schema)
        for block in _blocks(items, block_words)
    ]
    out = index.sparkSession.createDataFrame([], schema)
    for part in found:
        out = out.unionAll(part)
    return out


def sizes(index: DataFrame) -> DataFrame:
    """``key`` and ``n_words`` of every indexed document."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = batch.schema.field("keys").type.value_type
            for row in batch.to_pylist():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["keys"], key), pa.array(np.diff(np.frombuffer(row["starts"], np.int32)).astype(np.int64) - 1)], ["key", "n_words"])

    return index.select("keys", "starts").mapInArrow(read, f"key {_key_type(index)}, n_words long")


def covered(spans: Column) -> Column:
    """How many places a list of (first, last) stretches covers, overlaps counted once."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).cast("long").alias("to"))
    return F.aggregate(F.sort_array(spans), start, lambda done, s: F.struct(
        (done["n"] + F.greatest(F.lit(0), s["last"] - F.greatest(s["first"], done["to"] + 1) + 1)).alias("n"),
        F.greatest(done["to"], s["last"]).alias("to"),
    ))["n"]


def contamination(index: DataFrame, items: DataFrame, one_in: int = 20, near_terms: int = 8) -> DataFrame:
    """For every indexed document: key, n_words, n_hit, items (ids, sorted as strings), contaminated and near_items.

    A document is contaminated if at least one in ``one_in`` of its words lies inside
    a benchmark passage.  ``near_items`` are the items with a passage whose words may be
    reordered or have others between them (see ``matches``); they don't count towards
    the other columns.  Documents may share a key if their texts are equal.  An item without an id
    counts towards ``n_hit`` but isn't listed.
    """
    of_kind = lambda kind, value: F.when(F.col("kind") == kind, value)
    item = F.col("item_id").cast("string")
    found = matches(index, items, near_terms=near_terms).groupBy("key").agg(
        covered(F.collect_list(of_kind("phrase", F.struct("first", "last")))).alias("n_hit"),
        F.sort_array(F.collect_set(of_kind("phrase", item))).alias("items"),
        F.sort_array(F.collect_set(of_kind("near", item))).alias("near_items"),
    ).withColumnRenamed("key", "hit_key")
    docs = sizes(index)
    return docs.join(found, F.col("key") == F.col("hit_key"), "left").select(
        "key", "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce((F.col("n_hit") > 0) & (one_in * F.col("n_hit") >= F.col("n_words")), F.lit(False)).alias("contaminated"),
        F.coalesce("near_items", F.array().cast("array<string>")).alias("near_items"),
    )


def remove_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that aren't contaminated, with their columns as they are.

    Needs column ``text``.  Null and empty texts stay; repeated rows are judged alike;
    without items or documents nothing goes.  Reworded passages don't count towards the
    verdict, so they aren't searched for.
    """
    rows = packed(docs).withColumn("id", text_id(F.col("row.text")))
    index = build_index(rows.select(F.col("id").alias("key"), F.col("row.text").alias("text")))
    bad = contamination(index, items, near_terms=0).where("contaminated").select(F.col("key").alias("id")).distinct()
    return rows.join(pinned(bad, "contaminated-texts"), "id", "left_anti").select("row.*")
