"""Language identification by compression.

Text compresses best with a dictionary of its own language.  Each text is cut into
pieces, every piece is compressed with zstandard once per language, with that
language's sample text as a raw-content dictionary, and the language with the
smallest total wins.  Pieces keep the dictionary useful in long texts, which would
otherwise soon be compressed from their own beginning.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
PIECE = 2048
VERDICT = "language string, score double, sure boolean"
_NOT_LETTERS = re.compile(r"[\W\d_]+")


def letters_of(text: str) -> bytes:
    """Lower-case words with single spaces: case, digits and marks say little about a language."""
    return _NOT_LETTERS.sub(" ", text.lower()).encode("utf-8", "surrogatepass")


def samples(labelled: DataFrame, texts: int = 64, length: int = 1024, seed: int = 42) -> dict[str, bytes]:
    """A dictionary for each language in ``labelled`` (``text``, ``lang``), the most frequent language first.

    It holds up to ``length`` characters of each of up to ``texts`` texts, so its size is
    bounded: 64 KB of ASCII text by default.  Texts are dealt by hash into as many lots
    as are wanted, and the smallest hash of each lot is drawn.  Rows with nulls are left out.
    """
    rows = labelled.where("text is not null and lang is not null").select(
        "lang", "text", F.xxhash64(F.lit(seed), "text").alias("draw"))
    lots = rows.groupBy("lang", F.pmod("draw", F.lit(texts)).alias("lot")).agg(F.min("draw").alias("draw"), F.count("*").alias("n"))
    drawn = lots.join(rows, ["lang", "draw"]).select("lang", "draw", "n", F.substring("text", 1, length).alias("text")).distinct()
    found: dict[str, list] = {}
    for row in drawn.collect():
        found.setdefault(row.lang, []).append(row)
    frequent = sorted(found, key=lambda lang: (-sum(r.n for r in found[lang]), lang))
    return {lang: b" ".join(letters_of(r.text) for r in sorted(found[lang], key=lambda r: r.draw)) for lang in frequent}


def identified(text: Column, dictionaries: dict[str, bytes], least_margin: float = 0.02, level: int = 5) -> Column:
    """A struct of the best ``language``, a ``score`` and whether it is ``sure``.

    The score is the share by which the best total is smaller than the next, times
    ten, 1 at most.  A margin under ``least_margin`` rejects the guess: ``sure`` is
    false.  Null texts and those without a letter are ``und`` with score 0, and so is
    everything if there are no dictionaries.  Ties go to the first dictionary.
    """
    @F.pandas_udf(VERDICT)
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        languages, compressors = list(dictionaries), []
        for content in dictionaries.values():
            use = zstandard.ZstdCompressionParameters.from_level(level, source_size=PIECE, dict_size=len(content), write_content_size=False)
            raw = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            raw.precompute_compress(compression_params=use)
            compressors.append(zstandard.ZstdCompressor(dict_data=raw, compression_params=use))

        def one(text: str | None) -> tuple[str, float, bool]:
            if not compressors or text is None or not any(map(str.isalpha, text)):
                return UNKNOWN, 0.0, False
            data = letters_of(text)
            pieces = [data[i:i + PIECE] for i in range(0, len(data), PIECE)]
            sizes = [sum(len(c.compress(p)) for p in pieces) for c in compressors]
            best = min(range(len(sizes)), key=sizes.__getitem__)
            others = sizes[:best] + sizes[best + 1:]
            margin = (min(others) - sizes[best]) / min(others) if others else 1.0
            return languages[best], min(1.0, 10 * margin), margin >= least_margin

        for batch in batches:
            yield pd.DataFrame([one(t) for t in batch], columns=["language", "score", "sure"])

    return identify(text)
