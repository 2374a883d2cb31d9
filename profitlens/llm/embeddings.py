"""Near-duplicate embeddings by product quantisation.

A vector lies in the cell of its nearest centres, one centre for either half of its
components, so a few centres make many cells and cells grow in number with the data.
What remains after the cell's centres is coded in short parts, one byte each.  A vector
is looked up in its own cell and in those whose border is near: cosines come from a
table of the parts first, and those that may suffice are computed exactly.

Each pair is decided in one place only, so numbers of links count every link once, and
a task returns counts and a few links that keep groups together, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitlens.llm import shelves
from profitlens.llm.components import components
from profitlens.session import pinned

PARTS = 8


def units(column: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    """Arrays of numbers as rows of length 1 in double precision; short ones are filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = np.zeros((len(column), dims))
    rows[np.arange(dims) < np.asarray(column.value_lengths())[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # else squares of extreme numbers overflow
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances, less the points' own squares."""
    return (centres * centres).sum(1) - 2 * points @ centres.T


def _centres(points: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray:
    centres = points[rng.choice(len(points), min(k, len(points)), replace=False)]
    for _ in range(rounds):
        nearest = _distances(points, centres).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        n = np.bincount(nearest, minlength=len(centres))[:, None]
        centres = np.where(n > 0, sums / np.maximum(n, 1), centres)
    return centres


@dataclass(frozen=True)
class Codebook:
    """``halves``: centres for either half of a vector; ``parts``: centres for the parts of what remains."""

    halves: list[np.ndarray]
    parts: list[np.ndarray]

    @property
    def dims(self) -> int:
        return 2 * self.halves[0].shape[1]

    def centre(self, cell: np.ndarray) -> np.ndarray:
        return np.hstack([half[c] for half, c in zip(self.halves, np.divmod(cell, len(self.halves[1])))])

    def encoded(self, rows: np.ndarray, cell: np.ndarray) -> np.ndarray:
        rest = np.split(rows - self.centre(cell), PARTS, axis=1)
        return np.stack([_distances(x, part).argmin(1) for x, part in zip(rest, self.parts)], axis=1).astype(np.uint8)

    def decoded(self, codes: np.ndarray, cell: np.ndarray) -> np.ndarray:
        return self.centre(cell) + np.hstack([part[codes[:, i]] for i, part in enumerate(self.parts)])

    def cells(self, rows: np.ndarray, reach: float) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each row's cell, and all cells whose border is within ``reach``."""
        own, around = [], []
        for x, half in zip(np.hsplit(rows, 2), self.halves):
            far = _distances(x, half)
            nearest = far.argmin(1)
            apart = np.sqrt(np.maximum(_distances(half, half) + (half * half).sum(1)[:, None], 0))
            own.append(nearest)
            around.append(far - far.min(1, keepdims=True) <= 2 * reach * apart[nearest])
        k = len(self.halves[1])
        probes = [(np.flatnonzero(a)[:, None] * k + np.flatnonzero(b)).ravel() for a, b in zip(*around)]
        return own[0] * k + own[1], probes


def fitted(vectors: DataFrame, cell_rows: int = 1024, sample_rows: int = 20_000, seed: int = 0) -> Codebook:
    """A codebook learned from at most ``sample_rows`` rows of ``vectors``, with a cell for every ``cell_rows`` rows."""
    size = vectors.agg(F.count("*").alias("n"), F.max(F.size("embedding")).alias("dims")).first()
    sample = vectors.select("embedding").sample(min(1.0, 1.1 * sample_rows / max(size.n, 1)), seed).limit(sample_rows).toArrow()
    rng, dims = np.random.default_rng(seed), -(-(size.dims or 1) // (2 * PARTS)) * 2 * PARTS
    rows = units(sample["embedding"], dims) if len(sample) else np.ones((1, dims))
    k = int(np.ceil(np.sqrt(size.n / cell_rows))) or 1
    cells = Codebook([_centres(x, k, rng) for x in np.hsplit(rows, 2)], [])
    rest = rows - cells.centre(cells.cells(rows, 0.0)[0])
    return Codebook(cells.halves, [_centres(x, 256, rng) for x in np.split(rest, PARTS, axis=1)])


def indexed(vectors: DataFrame, book: Codebook, reach: float) -> DataFrame:
    """``vectors`` with their ``cell``, the cells to look them up in (``probes``) and their ``code``."""
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = units(batch.column("embedding"), book.dims)
            cell, probes = book.cells(rows, reach)
            codes = [c.tobytes() for c in book.encoded(rows, cell)]
            new = [pa.array(cell, pa.int64()), pa.array(probes, pa.list_(pa.int64())), pa.array(codes, pa.binary())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=[*batch.schema.names, "cell", "probes", "code"])

    own = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInArrow(code, f"{own}, cell long, probes array<long>, code binary")


def _search(book: Codebook, cosine: float, sigmas: float = 4.0) -> shelves.Search:
    """Finds links from the vectors that ask to those of a list.

    The coded vector errs by what it has beside the true one.  Seen from a vector at the
    least cosine, that error is spread over all directions; ``sigmas`` times its usual size is allowed for.
    """
    def opened(members: pa.Table):
        members = members.sort_by("node")
        node, n, cell = (np.asarray(members[name]) for name in ("node", "n", "cell"))
        true, codes = units(members["embedding"], book.dims), np.frombuffer(b"".join(members["code"].to_pylist()), np.uint8).reshape(len(node), PARTS)
        coded = book.decoded(codes, cell)
        along = np.maximum((true * coded).sum(1), 1e-9)
        beside = np.sqrt(np.maximum((coded * coded).sum(1) - along**2, 0))
        least = cosine * along - sigmas * beside * np.sqrt((1 - cosine**2) / book.dims)
        probes = members["probes"].combine_chunks()
        searched = np.repeat(np.arange(len(node)), np.asarray(probes.value_lengths())), np.asarray(probes.flatten())
        width = max(1, int(searched[1].max(initial=0)) + 1)
        searched = np.sort(searched[0] * width + searched[1])

        def pairs(run: pa.RecordBatch, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            asks, home = np.asarray(run.column("node")), np.asarray(run.column("cell"))
            table = [x @ part.T for x, part in zip(np.split(rows, PARTS, axis=1), book.parts)]
            guess = (rows @ book.centre(cell[:1]).T) + sum(t[:, codes[:, i]] for i, t in enumerate(table))
            i, j = np.nonzero(guess >= least)
            # the smaller node asks; the larger one does only where the smaller doesn't look
            unseen = home[i] >= width
            unseen |= searched[np.minimum(np.searchsorted(searched, j * width + home[i]), len(searched) - 1)] != j * width + home[i]
            own = (asks[i] < node[j]) | unseen
            i, j = i[own], j[own]
            exact = [(rows[i[k:k + 65536]] * true[j[k:k + 65536]]).sum(1) >= cosine for k in range(0, len(i), 65536)]
            near = np.concatenate(exact) if exact else np.zeros(0, bool)
            return i[near], j[near]

        def ask(run: pa.RecordBatch) -> pa.RecordBatch:
            rows, found = units(run.column("embedding"), book.dims), []
            for k in range(0, len(rows), 1024):
                i, j = pairs(run.slice(k, 1024), rows[k:k + 1024])
                found.append((i + k, j))
            i, j = map(np.concatenate, zip(*found))
            asks, copies = np.asarray(run.column("node")), np.asarray(run.column("n"))
            counts = np.r_[np.bincount(i, n[j], len(asks)), np.bincount(j, copies[i], len(node))].astype(np.int64)
            # all that one vector is linked to hang on the largest of them: in a dense group it is the same for all
            ends = np.r_[i[1:] != i[:-1], True][:len(i)]
            anchor = node[j[ends]][np.cumsum(ends) - ends] if len(i) else node[:0]
            links = np.unique(np.r_[np.c_[asks[i], anchor], np.c_[node[j], anchor]], axis=0)
            links = links[links[:, 0] != links[:, 1]]
            some, both = counts > 0, np.r_[asks, node]
            return pa.RecordBatch.from_arrays([
                pa.array(np.r_[both[some], links[:, 0]]),
                pa.concat_arrays([pa.nulls(int(some.sum()), pa.int64()), pa.array(links[:, 1])]),
                pa.array(np.r_[counts[some], np.zeros(len(links), np.int64)]),
            ], names=["a", "b", "n"])

        return ask

    return opened


def near_duplicates(rows: DataFrame, cosine: float = 0.93, cell_rows: int = 1024, sigmas: float = 2.0) -> DataFrame:
    """``key``, ``n_links`` and ``component`` for rows of (``key``, ``label``, ``embedding``).

    Vectors of equal label are linked if their cosine is ``cosine`` or more; ``n_links``
    counts a vector's links, and ``component`` is the smallest key it can reach.  Rows
    without a label, and vectors that are null, empty, zero or hold a null or a number
    that isn't finite, have no links.  Shorter vectors count as filled up with zeros.
    Equal vectors are looked up once, however many rows share them.

    A linked pair is found unless it lies across a border in an unusual direction: a
    vector at the least cosine is away by a known distance, of which one direction holds
    a share; ``sigmas`` times that share is how far beyond its cell a vector is looked
    for.  Two find 99.9 % of pairs at the least cosine, and nearly all of closer ones.
    """
    same = F.struct(F.col("label").cast("string").alias("label"), F.xxhash64("embedding").alias("x"), F.xxhash64(F.lit(1), "embedding").alias("y"))
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    usable = F.col("label").isNotNull() & (F.size("embedding") > 0) & F.forall("embedding", number) & F.exists("embedding", lambda x: x != 0)
    rows = rows.select("key", "label", "embedding").withColumn("vector", F.when(usable, same))
    vectors = pinned(
        rows.where("vector is not null").groupBy("vector")
        .agg(F.min("key").alias("first"), F.count("*").alias("n"), F.first("embedding").alias("embedding"))
        .withColumn("node", F.monotonically_increasing_id()), "vectors")
    book = fitted(vectors, cell_rows)
    reach = sigmas * float(np.sqrt((2 - 2 * cosine) / book.dims))
    index = pinned(indexed(vectors.select("node", "n", F.col("vector.label").alias("label"), "embedding"), book, reach), "vector-index")
    place = lambda cell: F.concat(cell.cast("string"), F.lit("/"), "label").alias("place")
    stored = index.select(place(F.col("cell")), "node", "n", "cell", "embedding", "probes", "code")
    questions = index.select("node", "n", "cell", "embedding", "label", F.explode("probes").alias("probe")).select(
        place(F.col("probe")), "node", "n", "cell", "embedding")
    found = pinned(shelves.answered(stored, questions, "node", _search(book, cosine), "a long, b long, n long", cell_rows), "vector-links")

    roots = components(found.where("b is not null").select("a", "b"))
    counts = found.where("b is null").groupBy("a").agg(F.sum("n").alias("others"))
    grouped = vectors.select("vector", "first", "n", "node").join(counts, F.col("node") == F.col("a"), "left").drop("a").join(
        roots.withColumnRenamed("node", "a"), F.col("node") == F.col("a"), "left").withColumn("root", F.coalesce("root", "node"))
    grouped = pinned(grouped.select("vector", "first", "root", (F.coalesce("others", F.lit(0)) + F.col("n") - 1).alias("n_links")), "vector-groups")
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component"))
    named = grouped.join(smallest, "root").select(F.col("vector").alias("known"), "n_links", "component")
    return rows.drop("embedding").join(named, F.col("vector") == F.col("known"), "left").select(
        "key", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "key").alias("component"))
