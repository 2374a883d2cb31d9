"""Removing lines that repeat an earlier line of the corpus, exactly or but for one word.

Near-equal lines are found by their deletion neighbourhood.  A line emits a key for
itself and for each variant with one word deleted.  Lines that differ in one replaced
word share the variant without it; a line with one word more shares the variant
without that word with the shorter line itself.  Keys are sums of word hashes, so a
line's keys take time in proportion to its length, not its square.  Lines that meet
are compared word by word before one is dropped.  Everything runs as DataFrame
operations, and no pairs within a group of equal keys are formed: each line meets
only the earliest of its group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profitlens.llm.rows import SPACES, let, one_of_each, words_of
from profitlens.session import pinned

#: Lines of fewer words are removed only if they repeat exactly: one word is too much of them.
NEAR_WORDS = 8


def _lines(rows: DataFrame) -> DataFrame:
    """Every line with a word: ``key``, ``pos`` (from 0), a 128-bit ``line`` id and its ``halves``.

    Of two lines that differ in one word, at most one word longer than the other, either
    the first or the last halves are equal.  What counts as half follows from the number
    of words of the longer line, which is a line's own or one more; hence four hashes.
    """
    trimmed = F.btrim("text", F.lit(SPACES))
    single = F.when(F.col("text").rlike(r"[\x09-\x0D]|\x20\x20"), F.regexp_replace("text", r"[\x20\x09-\x0D]+", " ")).otherwise(F.col("text"))
    halves = [
        F.expr(f"xxhash64({sign}1, n + {more}, substring_index(text, ' ', {sign}int((n + {more} - 1) / 2)))")
        for sign in ("", "-") for more in (0, 1)
    ]
    return (
        rows.select("key", F.posexplode(F.split("text", "\n")).alias("pos", "text"))
        .withColumn("text", trimmed).where("text != ''").withColumn("text", single)
        .withColumn("n", F.length("text") - F.length(F.replace("text", F.lit(" "), F.lit(""))) + 1)
        .select(
            "key", "pos", F.struct(F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b")).alias("line"),
            F.when(F.col("n") >= NEAR_WORDS, F.array(*halves)).alias("halves"),
        )
    )


def _deletions(words: Column) -> Column:
    """Keys of the line (``whole``) and of its variants with one word deleted.

    ``s`` keys hold the deleted word's place and everyone else's: lines with equal ones
    differ in that word only.  ``d`` keys hold which words follow each other instead, as
    the places after a deleted word shift.
    """
    small = lambda h: F.pmod(h, F.lit(2**40))  # sums of millions of them fit a long
    total = lambda xs: F.aggregate(xs, F.lit(0).cast("long"), lambda a, x: a + x)

    def keys(w: Column) -> Column:
        n = F.size(w)
        placed = F.transform(w, lambda x, i: small(F.xxhash64(i, x)))
        follows = lambda x, y: small(F.xxhash64(F.coalesce(x, F.lit("")), F.coalesce(y, F.lit(""))))
        plain = F.transform(w, lambda x, i: follows(x, F.get(w, i + 1)))
        key = lambda kind, *parts: F.xxhash64(F.lit(kind), *parts)
        row = lambda whole, k: F.struct(F.lit(whole).alias("whole"), k.alias("variant"))
        replaced = let(placed, lambda xs: let(total(xs), lambda t: F.transform(xs, lambda x, i: row(False, key("s", n, i, t - x)))))
        bridged = lambda xs, t, x, i: t - x + F.when(i == 0, 0).otherwise(follows(F.get(w, i - 1), F.get(w, i + 1)) - F.get(xs, i - 1))
        removed = let(plain, lambda xs: let(total(xs), lambda t: F.concat(
            F.array(row(True, key("d", n, t))), F.transform(xs, lambda x, i: row(False, key("d", n - 1, bridged(xs, t, x, i)))))))
        return F.concat(replaced, removed)

    return let(words, keys)


def within_one_word(left: Column, right: Column) -> Column:
    """Whether two lists of words are equal but for one replaced, added or missing word."""
    def compare(pair: Column) -> Column:
        a, b = pair["long"], pair["short"]
        same = F.filter(F.sequence(F.lit(1), F.size(b) + 1), lambda i: ~F.get(a, i - 1).eqNullSafe(F.get(b, i - 1)))
        at = F.coalesce(F.get(same, F.lit(0)), F.size(b) + 1)  # first place where they differ
        rest = lambda xs, start: F.slice(xs, start, F.size(xs) + 1)
        return let(at, lambda i: F.when(F.size(a) == F.size(b), rest(a, i + 1) == rest(b, i + 1))
                   .when(F.size(a) == F.size(b) + 1, rest(a, i + 1) == rest(b, i)).otherwise(F.lit(False)))

    ordered = F.when(F.size(left) >= F.size(right), F.struct(left.alias("long"), right.alias("short"))).otherwise(
        F.struct(right.alias("long"), left.alias("short")))
    return let(ordered, compare)


def _near_repeats(rows: DataFrame, distinct: DataFrame) -> DataFrame:
    """First places of lines that differ by one word from a line that appears earlier."""
    # lines that share no half with another can't have a partner
    halves = distinct.where("halves is not null").select("first", F.explode("halves").alias("half"))
    shared = pinned(halves.groupBy("half").count().where("count > 1").select("half"), "line-halves")
    possible = halves.join(shared, "half", "left_semi").select("first").distinct()
    wanted = possible.groupBy("first.key").agg(F.collect_list("first.pos").alias("wanted"))
    text = let(F.split("text", "\n"), lambda lines: F.transform("wanted", lambda pos: F.struct(
        pos.alias("pos"), words_of(F.get(lines, pos)).alias("words"))))
    lines = pinned(
        rows.join(wanted, "key").select("key", F.explode(text).alias("x")).select(F.struct("key", "x.pos").alias("first"), "x.words"),
        "near-lines")

    variants = lines.select("first", F.explode(_deletions(F.col("words"))).alias("v")).select("first", "v.*")
    # of lines that are variants of each other's, the earliest; of a whole line, the line itself
    groups = variants.groupBy("variant").agg(
        F.min("first").alias("low"), F.max("first").alias("high"), F.min(F.when(F.col("whole"), F.col("first"))).alias("whole_low"),
    ).where("low != high").drop("high")
    met = variants.select("variant", "first").join(pinned(groups, "line-groups"), "variant")
    pairs = met.select("first", F.explode(F.array_distinct(F.array("low", "whole_low"))).alias("earlier")).where("earlier < first").distinct()
    return (
        pairs.join(lines, "first").join(lines.select(F.col("first").alias("earlier"), F.col("words").alias("other")), "earlier")
        .where(within_one_word(F.col("words"), F.col("other"))).select("first").distinct()
    )


def repeated_lines(rows: DataFrame) -> DataFrame:
    """``key`` and ``removed``: the places (from 0) of the lines to remove, for texts that have any.

    ``rows`` has a unique, orderable ``key`` and ``text``.  A line counts by its words;
    white space around and between them doesn't matter.  It is removed if the same line
    stands earlier (in a smaller key, or above it), or if its first appearance comes
    after that of a line that differs in one word, both having ``NEAR_WORDS`` or more.
    """
    rows = rows.select("key", "text")
    lines = pinned(_lines(rows), "lines")
    distinct = pinned(lines.groupBy("line").agg(
        F.min(F.struct("key", "pos")).alias("first"), F.count("*").alias("n"), F.first("halves").alias("halves")), "distinct-lines")
    near = _near_repeats(rows, distinct).withColumn("near", F.lit(True))
    marked = pinned(
        distinct.select("line", "first", "n").join(near, "first", "left").where("n > 1 or near").select("line", "first", "near"), "marked-lines")
    again = F.col("near").isNotNull() | (F.struct("key", "pos") != F.col("first"))
    return lines.select("key", "pos", "line").join(marked, "line").where(again).groupBy("key").agg(F.collect_list("pos").alias("removed"))


def without(text: Column, removed: Column) -> Column:
    """``text`` without the lines at the places in ``removed`` (null: none)."""
    kept = lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed), lambda i: F.get(lines, i)), "\n")
    return F.when(removed.isNull(), text).otherwise(let(F.split(text, "\n"), kept))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Documents without their repeated lines; the columns stay, and ``n_chars`` follows the text.

    Needs ``doc_id`` and ``text``.  The earliest line is that of the smallest ``doc_id``
    (null first).  A document whose lines with words all went is left out; one that
    never had any stays as it is.  Of rows with equal ``doc_id`` and text one stays.
    """
    keyed = one_of_each(docs).withColumnRenamed("id", "key")
    removed = repeated_lines(keyed.select("key", F.col("row.text").alias("text")))
    text = F.col("text")
    joined = keyed.join(removed, "key", "left").withColumn("text", without(F.col("row.text"), F.col("removed")))
    new = {"text": text, "n_chars": F.when(F.col("removed").isNull(), F.col("row.n_chars")).otherwise(F.length(text))} if "n_chars" in docs.columns else {"text": text}
    return joined.where(F.col("removed").isNull() | (F.btrim(text, F.lit(SPACES)) != "")).select(
        *(new.get(name, F.col(f"row.`{name}`")).alias(name) for name in docs.columns))
