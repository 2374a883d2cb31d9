"""Operators that filter or rewrite documents, against brute-force versions on small odd tables."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from llm.texts import SCHEMA, odd_rows, sentence
from profitlens.llm import decontamination, line_dedup, mixing, quality_rules, simhash
from profitlens.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).repartition(3).cache()


@pytest.mark.parametrize("operator", [
    quality_rules.filter_documents, line_dedup.drop_repeated_lines, simhash.drop_near_duplicates, mixing.mix_documents,
    lambda d: decontamination.remove_contaminated(d, d.select(F.col("doc_id").alias("item_id"), "text").where("doc_id < 3")),
])
def test_columns_stay_and_empty_tables_pass(docs, operator):
    assert operator(docs.limit(0)).count() == 0
    out = operator(docs)
    assert out.columns == docs.columns
    assert 0 < out.count()


def test_measures(docs):
    def expected(text):
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        hit = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(hit))

    repeats = "a b c d e f g h i " * 2 + "# z | a b c d e f g h\nq\nq\n"
    rows = docs.select("text").unionAll(docs.sparkSession.createDataFrame([(repeats,), ("w " * 30,)], "text string"))
    for r in quality_rules.measured(rows).select("text", "measures.*").collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected(r.text)


def test_thresholds_follow_the_group(spark):
    """Made-up tables of one source that always uses symbols, and one where they are rare."""
    rng = random.Random(1)
    plain = [(i, "en", "prose", sentence(rng, 40)) for i in range(80)]
    tables = [(100 + i, "en", "tables", sentence(rng, 40).replace(" ", " | ")) for i in range(80)]
    odd = [(200, "en", "prose", sentence(rng, 40).replace(" ", " | "))]
    rows = quality_rules.measured(spark.createDataFrame(plain + tables + odd, "id int, lang string, source string, text string"))
    judged = quality_rules.judged(rows, quality_rules.thresholds(quality_rules.sketches(rows)))
    assert [r.id for r in judged.where("not kept").collect()] == [200]


def test_usual_range_widens_with_the_group(spark):
    """Made-up words of one length in one source and of many lengths in another, judged as by exact quantiles."""
    rng = random.Random(5)
    text = lambda length: " ".join("".join(rng.choices("bdfgklmn", k=length)) for _ in range(30))
    lengths = [("even", 6)] * 59 + [("even", 12)] + [("mixed", 2 + i % 11) for i in range(99)] + [("mixed", 60)]
    docs = [(i, "en", source, text(n), float(n)) for i, (source, n) in enumerate(lengths)]
    rows = quality_rules.measured(spark.createDataFrame(docs, "id int, lang string, source string, text string, length double"))
    least = next(r.least_distance for r in quality_rules.RULES if r.measure == "chars_per_word")

    def expected(source, length):
        group = sorted(n for s, n in lengths if s == source)
        low, mid, high = (group[math.ceil(p * len(group)) - 1] for p in (0.05, 0.5, 0.95))
        return abs(length - mid) <= max(least, 4 * min(mid - low, high - mid))

    got = quality_rules.judged(rows, quality_rules.thresholds(quality_rules.sketches(rows))).collect()
    assert {r.id: r.kept for r in got} == {i: expected(source, n) for i, (source, n) in enumerate(lengths)}
    assert [r.id for r in got if not r.kept] == [59, 159]


def test_sketches_merge(docs):
    rows = quality_rules.measured(docs)
    whole = quality_rules.sketches(rows)
    halves = quality_rules.sketches(rows.where("doc_id < 20")).unionAll(quality_rules.sketches(rows.where("doc_id >= 20 or doc_id is null")))
    count = lambda t: sorted((str(r.lang), str(r.source), r.n_texts) for r in t.collect())
    assert count(quality_rules.merged(halves)) == count(whole)


def near(a, b):
    a, b = (a, b) if len(a) >= len(b) else (b, a)
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    return a[same + 1:] == (b[same + 1:] if len(a) == len(b) else b[same:]) and len(a) - len(b) < 2


def test_repeated_lines(spark):
    """Made-up lines, each edited at random by a word or two."""
    rng = random.Random(5)
    base = [sentence(rng, n).split() for n in (3, 8, 9, 12, 12, 25)]
    rows = []
    for key in range(60):
        lines = []
        for _ in range(rng.randint(0, 4)):
            words = list(rng.choice(base))
            for _ in range(rng.choice([0, 0, 1, 1, 2])):
                at = rng.randrange(len(words))
                words[at:at + rng.randint(0, 1)] = rng.choices(_WORDS, k=rng.randint(0, 1))
            lines.append(rng.choice([" ", "  ", "\t"]).join(words))
        rows.append((key, "\n".join(lines)))
    first = {}
    for key, text in rows:
        for pos, line in enumerate(text.split("\n")):
            if words := tuple(WORD.findall(line)):
                first.setdefault(words, (key, pos))
    gone = {a for a in first for b in first if first[b] < first[a] and min(len(a), len(b)) >= line_dedup.NEAR_WORDS and near(a, b)}
    expected = {
        key: found for key, text in rows
        if (found := [p for p, x in enumerate(text.split("\n")) if (w := tuple(WORD.findall(x))) and (w in gone or first[w] != (key, p))])
    }
    got = line_dedup.repeated_lines(spark.createDataFrame(rows, "key long, text string"))
    assert gone and {r.key: sorted(r.removed) for r in got.collect()} == expected


_WORDS = ["zu", "zo", "ze"]


def test_line_removal_rewrites_texts(spark):
    rows = [(1, "a b\n\nc"), (2, "c\nd\n"), (3, "a b\n c "), (4, None), (5, "")]
    out = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in out.collect()} == {1: "a b\n\nc", 2: "d\n", 4: None, 5: ""}


def components_by_hand(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(60)] + [(5, 5), (100, 101), (101, 100)], "a long, b long")
    assert {r.node: r.root for r in components(links).collect()} == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


@pytest.mark.parametrize("bucket_size", [3, 1000])
def test_fingerprints_within_radius_are_linked(spark, bucket_size):
    rng = random.Random(7)
    middle = rng.getrandbits(64)
    prints = {int(np.uint64(middle ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 7)))).astype(np.int64)) for _ in range(120)}
    expected = components_by_hand(sorted(prints), lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 4)
    links = simhash.linked(spark.createDataFrame([(p,) for p in prints], "print long"), 4, bucket_size)
    roots = {r.node: r.root for r in components(links).collect()}
    assert {p: roots.get(p, p) for p in prints} == expected


def test_near_duplicates_keep_one(docs):
    kept = Counter(r.doc_id for r in simhash.drop_near_duplicates(docs).collect())
    assert kept[3] == 1 and kept[7] == 1 and kept[None] == 1 and 40 not in kept
    assert kept[42] == 1 and 43 not in kept and 44 not in kept  # texts without words form one group


def test_contamination(spark, docs):
    words = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    texts = {r.doc_id: r.text for r in docs.where("doc_id is not null").collect()}
    passage = " ".join(WORD.findall(texts[45])[500:540])
    items = [(1, passage.upper()), (10, passage), (2, "ba ko"), (3, None), (4, "..."), (5, texts[0]), (None, texts[1])]
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(0, len(w) - 12) or bool(w)):
            windows.setdefault(tuple(w[i:i + 13]), set()).add(item)
    index = decontamination.build_index(docs.where("doc_id is not null").select(F.col("doc_id").alias("key"), "text").distinct(), segment_words=300)
    got = {r.key: r for r in decontamination.contamination(index, spark.createDataFrame(items, "item_id long, text string")).collect()}
    for key, text in texts.items():
        w, hit, found = words(text), set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if (ids := windows.get(tuple(w[i:i + n]))):
                    hit |= set(range(i, i + n))
                    found |= ids
        ids = sorted(str(x) for x in found if x is not None)
        assert (got[key].n_words, got[key].n_hit, got[key].items, got[key].contaminated) == (len(w), len(hit), ids, bool(hit) and 20 * len(hit) >= len(w))


def test_proximity_matches(spark):
    docs = spark.createDataFrame([(1, "x alpha y y beta gamma"), (2, "alpha " + "y " * 30 + "beta gamma"), (3, "gamma alpha beta")], "key long, text string")
    items = spark.createDataFrame([(9, "alpha beta gamma")], "item_id long, text string")
    found = decontamination.matches(decontamination.build_index(docs), items, near_terms=3, span=6).where("kind = 'near'").collect()
    assert sorted((r.key, r.first, r.last) for r in found) == [(1, 1, 5), (3, 0, 2)]


def test_reworded_passages_are_reported(spark):
    """Passages reordered, with words put in between, spread too far, and whole, of an item longer than a passage."""
    rng = random.Random(5)
    item = [f"w{i}" for i in range(12)] + ["extraordinarily", "common"] + [f"v{i}" for i in range(30)]
    passage = item[5:25]
    spread = lambda n: " ".join(w + " so" * n for w in passage)
    texts = [" ".join(rng.sample(passage, len(passage))), spread(1), spread(9), " ".join(passage), "extraordinarily common " * 50]
    index = decontamination.build_index(spark.createDataFrame(list(enumerate(texts)), "key long, text string").coalesce(1), segment_words=30)
    rows = decontamination.contamination(index, spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")).collect()
    assert {r.key: (r.n_hit, r.items, r.near_items) for r in rows} == {
        0: (0, [], ["7"]), 1: (0, [], ["7"]), 2: (0, [], []), 3: (20, ["7"], ["7"]), 4: (0, [], [])}


def test_proximity_uses_the_rarest_words_of_each_passage(spark):
    rng = random.Random(6)
    draw = lambda n: [str(int(rng.paretovariate(0.7))) for _ in range(n)]
    texts, items = [draw(rng.randint(0, 60)) for _ in range(60)], [draw(rng.randint(1, 9)) for _ in range(30)]
    count = Counter(w for t in texts for w in t)
    ties = {w: int(decontamination.hashes([w.encode()])[0]) for t in texts + items for w in t}
    expected = set()
    for i, item in enumerate(items):
        for at in range(max(1, len(item) - 4)):
            rare = set(sorted(set(item[at:at + 5]), key=lambda w: (count[w], ties[w]))[:3])
            expected |= {(k, i) for k, t in enumerate(texts) if any(rare <= set(t[j:j + 7]) for j in range(len(t)))}
    table = lambda rows, key: spark.createDataFrame([(i, " ".join(r)) for i, r in enumerate(rows)], f"{key} long, text string")
    index = decontamination.build_index(table(texts, "key").coalesce(2), segment_words=200)
    found = decontamination.matches(index, table(items, "item_id"), window=5, near_terms=3, span=7, block_words=40).where("kind = 'near'")
    assert {(r.key, r.item_id) for r in found.collect()} == expected and len(expected) > 50


def test_mix_reaches_its_targets(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(["a", "a", "b", "c", None]), rng.randint(0, 90)) for i in range(3000)] + [(9999, "tiny", 4)]
    mix = lambda parts: mixing.copies(spark.createDataFrame(rows, "key long, source string, size long").repartition(parts)).collect()
    got = mix(3)
    assert sorted((r.key, r.copies) for r in got) == sorted((r.key, r.copies) for r in mix(7))
    for source in {r.source for r in got}:
        mine = [r for r in got if r.source == source]
        assert abs(sum(r.size * r.copies for r in mine) - mine[0].target) <= 2 * max(r.size for r in mine)
        assert max(r.copies for r in mine) <= 3
    assert sum({r.source: r.target for r in got}.values()) == pytest.approx(sum(r.size for r in got))


def test_targets_share_out_what_small_sources_cannot_take(spark):
    sizes = {"a": 100, "b": 1, "c": 50, "d": 7, None: 0}
    order, weight = sorted(sizes, key=lambda s: (s is None, s or "")), {}
    for i, source in enumerate(order):
        weight[source] = (1, 2, 3)[i % 3]
    target, free, left = {}, set(order), sum(sizes.values())
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] > 3 * sizes[s]}
        for s in full or free:
            target[s] = 3 * sizes[s] if full else level * weight[s]
        left -= sum(target[s] for s in full)
        free = free - full if full else set()
    got = mixing.targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r.source: r.target for r in got} == pytest.approx(target)


def test_fingerprint_of_few_words():
    import xxhash
    assert simhash.fingerprint(None, 4) == simhash.fingerprint(" \n", 4) == 0
    assert np.int64(simhash.fingerprint("A b", 4)).astype(np.uint64) == xxhash.xxh64_intdigest(b"a b", 42)
