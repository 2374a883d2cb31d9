"""Token counts that follow edits without encoding whole texts again.

A text is cut into leaves of some hundred characters, each a run of whole pre-tokens
(the pieces that byte-pair encoding never joins), so the counts of the leaves add up
to that of the text.  They are the leaves of a segment tree of sums.  An edit encodes
again only the leaves that it touches, with their neighbours where it reaches a leaf's
edge, and updates the sums above them.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How texts are split before encoding; belongs to the vocabulary files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
STATE = "sizes array<int>, tree array<long>"
#: A white space after a letter or digit begins a pre-token whatever stands around the two.
_CUT = re.compile(r"(?<=[^\W_])[ \n]")


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def leaves(text: str, size: int) -> list[str]:
    """``text`` in parts of about ``size`` characters that are encoded independently."""
    parts, begin = [], 0
    while begin < len(text):
        cut = _CUT.search(text, begin + size)
        end = cut.start() if cut else len(text)
        parts.append(text[begin:end])
        begin = end
    return parts


def build_tree(counts: list[int]) -> list[int]:
    """Sums in heap order: node i has children 2i and 2i + 1, node 1 the total; node 0 is unused."""
    width = 1 << max(0, len(counts) - 1).bit_length()
    tree = [0] * width + counts + [0] * (width - len(counts))
    for i in range(width - 1, 0, -1):
        tree[i] = tree[2 * i] + tree[2 * i + 1]
    return tree


def edited(text: str, sizes: list[int], tree: list[int], edits: list[tuple[int, int, str]], encode, leaf_size: int = 128) -> tuple[str, list[int], list[int], int]:
    """The text after ``edits``, its leaf sizes and tree, and how many characters were encoded again.

    Edits (start, end, new text) count characters of the old text and don't overlap.  What
    grows beyond twice ``leaf_size`` is cut anew, so later edits there stay cheap; if it
    needs more leaves than it had, the sums are built again from the counts of all leaves.
    """
    sizes, tree, width = list(sizes) or [0], list(tree), len(tree) // 2
    starts = [0]
    for size in sizes:
        starts.append(starts[-1] + size)
    leaf = 0
    spans: list[list] = []  # first leaf, last leaf, edits; leaves at whose edge nothing changes
    for start, end, new in sorted(edits):
        while leaf + 1 < len(sizes) and starts[leaf + 1] < start:
            leaf += 1
        last = leaf
        while last + 1 < len(sizes) and starts[last + 1] <= end:
            last += 1
        if spans and leaf <= spans[-1][1]:
            spans[-1][1] = max(last, spans[-1][1])
            spans[-1][2].append((start, end, new))
        else:
            spans.append([leaf, last, [(start, end, new)]])
    pieces, done, again = [], 0, 0
    changed: list[tuple[int, int, list[tuple[int, int]]]] = []  # first leaf, last leaf, new sizes and counts
    for first, last, inside in spans:
        at, region = starts[first], []
        for start, end, new in inside:
            region += [text[at:start], new]
            at = end
        region = "".join([*region, text[at:starts[last + 1]]])
        pieces += [text[done:starts[first]], region]
        done, again = starts[last + 1], again + len(region)
        parts = leaves(region, leaf_size) if len(region) > 2 * leaf_size else [region]
        changed.append((first, last, [(len(part), len(encode(part))) for part in parts]))
    if any(len(new) > last - first + 1 for first, last, new in changed):
        kept = list(zip(sizes, tree[width:]))
        for first, last, new in reversed(changed):
            kept[first:last + 1] = new
        kept = [leaf for leaf in kept if leaf[0]]
        sizes, tree = [size for size, _ in kept], build_tree([count for _, count in kept])
    else:
        for first, last, new in changed:
            for i, (size, count) in enumerate(new + [(0, 0)] * (last - first + 1 - len(new)), first):
                sizes[i] = size
                node = width + i
                change = count - tree[node]
                while node and change:
                    tree[node] += change
                    node //= 2
    return "".join([*pieces, text[done:]]), sizes, tree, again


def counted(text: Column, ranks: bytes, leaf: int = 128) -> Column:
    """A struct of leaf ``sizes`` and the ``tree`` of counts for each text; ``total`` reads the count.

    ``ranks`` is the content of a vocabulary file (a token in base64 and its rank on
    each line), which goes to the executors with the function.  A null text is empty.
    """
    @F.pandas_udf(STATE)
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encode = _encoding(ranks).encode_ordinary
        for batch in batches:
            parts = [leaves(t or "", leaf) for t in batch]
            yield pd.DataFrame({
                "sizes": [[len(p) for p in x] for x in parts],
                "tree": [build_tree([len(encode(p)) for p in x]) for x in parts],
            })

    return count(text)


def recounted(text: Column, state: Column, edits: Column, ranks: bytes, leaf: int = 128) -> Column:
    """Apply ``edits`` (array of structs ``start``, ``end``, ``new``) to a text and its state.

    Gives a struct of the new ``text``, ``sizes`` and ``tree``, and ``encoded``: the
    characters that had to be encoded again.  Null or no edits change nothing.
    """
    @F.pandas_udf(f"text string, {STATE}, encoded long")
    def update(batches: Iterator[tuple[pd.Series, pd.DataFrame, pd.Series]]) -> Iterator[pd.DataFrame]:
        encode = _encoding(ranks).encode_ordinary
        for texts, states, changes in batches:
            rows = [
                edited(t or "", s, tree, [(e["start"], e["end"], e["new"] or "") for e in (c if c is not None else ())], encode, leaf)
                for t, s, tree, c in zip(texts, states["sizes"], states["tree"], changes)
            ]
            yield pd.DataFrame(rows, columns=["text", "sizes", "tree", "encoded"])

    return update(text, state, edits)


def total(tree: Column) -> Column:
    """The number of tokens that a tree stands for."""
    return F.get(tree, F.lit(1))
