"""Quality rules whose thresholds adapt to each language and source.

Fixed cut-offs reject good text of an unusual source and pass bad text of a
clean one.  Here each text is measured, the measures of every (language, source)
are summarised in quantile sketches, and a text is rejected when it lies far
outside what is usual in its own group.  Sketches are plain table columns that
merge, so those of earlier loads can be kept and combined with new ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profitlens.llm.rows import SPACES, let, packed, words_of
from profitlens.session import pinned

WINDOW = 8
GROUP = ("lang", "source")


@dataclass(frozen=True)
class Rule:
    """A measure, and the least distance from the median that can count as unusual."""

    measure: str
    least_distance: float


#: All measures are ratios, so that they compare across text lengths.
RULES = (
    Rule("symbols_per_word", 0.25),
    Rule("chars_per_word", 1.5),
    Rule("capitals_per_letter", 0.3),
    Rule("dup_line_share", 0.4),
    Rule("repeat_word_share", 0.28),
)


def repeated_window_words(words: Column, window: int = WINDOW) -> Column:
    """How many words lie in a run of ``window`` words that the text has twice or more."""
    def covered(found: Column) -> Column:
        # found: (hash, position) in order; positions whose hash has an equal neighbour
        def repeated(x: Column, i: Column) -> Column:
            before = F.when(i > 0, F.get(found, i - 1)["h"] == x["h"]).otherwise(F.lit(False))
            after = F.coalesce(F.get(found, i + 1)["h"] == x["h"], F.lit(False))
            return before | after

        starts = F.sort_array(F.transform(F.filter(found, repeated), lambda x: x["at"]))
        return let(starts, lambda s: F.aggregate(
            F.transform(s, lambda at, i: F.least(F.lit(window), F.coalesce(F.get(s, i + 1) - at, F.lit(window)))),
            F.lit(0), lambda total, n: total + n,
        ))

    def count(hashes: Column) -> Column:
        keyed = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            let(F.sort_array(keyed), covered))

    windows = let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: F.transform(
        F.sequence(F.lit(1), F.size(hashes) - (window - 1)), lambda i: F.xxhash64(F.slice(hashes, i, window))))
    return F.when(F.size(words) <= window, F.lit(0)).otherwise(let(windows, count)).cast("long")


def measured(rows: DataFrame, text: str = "text") -> DataFrame:
    """``rows`` with a struct column ``measures`` added (it replaces one of that name).

    A null text counts as empty; a text without words has 0 for every measure.
    """
    column = F.coalesce(F.col(f"`{text}`"), F.lit(""))

    def lines(text: Column) -> Column:
        filled = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
        return let(F.transform(filled, lambda line: F.struct(F.xxhash64(line), F.length(line))),
                   lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup")))

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_window_words(words).alias("n_repeat_words"),
        )

    raw = rows.withColumn("measures", F.struct(
        let(words_of(column), counts).alias("words"),
        lines(column).alias("lines"),
        F.regexp_count(column, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(column, r"[^A-Z]+", "")).alias("capitals"),
    ))
    m = F.col("measures")
    share = lambda part, whole: F.when(whole > 0, part / whole).otherwise(F.lit(0.0))
    n_words = m["words"]["n_words"]
    return raw.withColumn("measures", F.struct(
        n_words.alias("n_words"),
        m["words"]["word_chars"].alias("word_chars"),
        m["n_symbols"].alias("n_symbols"),
        m["lines"]["dup"].cast("long").alias("n_dup_lines"),
        m["words"]["n_repeat_words"].alias("n_repeat_words"),
        share(m["n_symbols"], n_words).alias("symbols_per_word"),
        share(m["words"]["word_chars"], n_words).alias("chars_per_word"),
        share(m["capitals"], m["words"]["word_chars"]).alias("capitals_per_letter"),
        share(m["lines"]["dup"], m["lines"]["n"]).alias("dup_line_share"),
        share(m["words"]["n_repeat_words"], n_words).alias("repeat_word_share"),
    ))


def base_failed(min_words: int = 20, repeat_percent: int = 30) -> Column:
    """Texts that fail whatever is usual around them: too short, or mostly repetition."""
    m = F.col("measures")
    return (m["n_words"] < min_words) | (100 * m["n_repeat_words"] > repeat_percent * m["n_words"])


def sketches(rows: DataFrame, group: tuple[str, ...] = GROUP, accuracy: int = 400) -> DataFrame:
    """One quantile sketch for each rule and group; ``merged`` combines such tables."""
    return rows.where(F.col("measures.n_words") > 0).groupBy(*group).agg(
        *(F.kll_sketch_agg_double(F.col(f"measures.{r.measure}"), F.lit(accuracy)).alias(r.measure) for r in RULES),
        F.count("*").alias("n_texts"),
    )


def merged(tables: DataFrame, group: tuple[str, ...] = GROUP) -> DataFrame:
    """Sketches of several loads, or of finer groups, combined into one row per group."""
    return tables.groupBy(*group).agg(
        *(F.kll_merge_agg_double(F.col(r.measure)).alias(r.measure) for r in RULES),
        F.sum("n_texts").alias("n_texts"),
    )


def thresholds(summary: DataFrame, group: tuple[str, ...] = GROUP, spread: float = 4.0, least_texts: int = 50) -> DataFrame:
    """The range of usual values for each rule and group.

    The range reaches from the median to both sides by ``spread`` times the distance
    between the median and the nearer of the 5th and 95th percentile, and by the rule's
    least distance at least.  Bad texts tend to lie on one side of the median, so up to
    half of a group can be bad on that side without widening its range.
    A group of fewer than ``least_texts`` texts gets the range of its language.
    """
    def ranges(table: DataFrame) -> list[Column]:
        def one(rule: Rule) -> Column:
            quantile = lambda p: F.kll_sketch_get_quantile_double(F.col(rule.measure), F.lit(p))
            return let(F.struct(quantile(0.05).alias("low"), quantile(0.5).alias("mid"), quantile(0.95).alias("high")),
                       lambda q: let(F.greatest(F.lit(rule.least_distance), spread * F.least(q["mid"] - q["low"], q["high"] - q["mid"])),
                                     lambda d: F.struct((q["mid"] - d).alias("least"), (q["mid"] + d).alias("most")))).alias(rule.measure)
        return [F.struct(*map(one, RULES)).alias("usual"), "n_texts"]

    wide = merged(summary, group[:1])
    by_group = summary.select(*(F.col(g).alias(f"group_{g}") for g in group), *ranges(summary))
    by_first = wide.select(F.col(group[0]).alias("wide_key"), F.col("n_texts").alias("wide_texts"), ranges(wide)[0].alias("wide_usual"))
    return by_group.join(by_first, F.col(f"group_{group[0]}").eqNullSafe(F.col("wide_key")), "left").select(
        *(f"group_{g}" for g in group),
        F.when(F.col("n_texts") >= least_texts, F.col("usual")).otherwise(F.col("wide_usual")).alias("usual"),
    )


def judged(rows: DataFrame, limits: DataFrame, group: tuple[str, ...] = GROUP) -> DataFrame:
    """``rows`` with ``base_failed``, ``broken_rules`` (names) and ``kept`` added.

    Rows of a group without limits (all its texts are empty) fail the base rules anyway.
    """
    same = [F.col(g).eqNullSafe(F.col(f"group_{g}")) for g in group]
    m, usual = F.col("measures"), F.col("usual")
    broken = F.filter(F.array(*(
        F.when(~m[r.measure].between(usual[r.measure]["least"], usual[r.measure]["most"]), F.lit(r.measure)) for r in RULES
    )), lambda name: name.isNotNull())
    return (
        rows.join(limits, same, "left")
        .withColumn("base_failed", base_failed())
        .withColumn("broken_rules", broken)
        .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))
        .drop("usual", *(f"group_{g}" for g in group))
    )


def filter_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their columns as they are.

    Needs columns ``text``, ``lang`` and ``source``; nulls in the last two form
    groups of their own.  Null, empty and very short texts go.  Repeated rows are
    judged alike.  An empty table stays empty.
    """
    own = packed(docs).select("row", F.col("row.text").alias("text"), *(F.col(f"row.{g}").alias(g) for g in GROUP))
    limits = pinned(thresholds(pinned(sketches(measured(own.drop("row"))), "measure-sketches")), "usual-ranges")
    # texts are measured again where they lie: that takes less than moving them to a list of verdicts.  The verdict
    # names the measures many times; behind a generator they are computed once
    again = measured(own).drop("text").withColumn("measures", F.explode(F.array("measures")))
    return judged(again, limits).where("kept").select("row.*")
