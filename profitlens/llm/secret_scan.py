"""Finding secrets in text with regular expressions behind a trigram index.

Most texts hold no secret, and an expression is slow to run over all of them.  For
each rule a Boolean query is derived: which three-letter sequences must a text
contain for the expression to match at all?  Every block of texts gets posting lists
of those trigrams, the queries intersect and unite them, and the expression runs on
the texts that are left.  A rule without mandatory trigrams runs on every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from re import _parser  # the standard library's own parse of an expression

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret.  Matches whose ``group`` is shorter than ``least`` are dropped."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    any_case: bool = False

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))


#: Assigned passwords and tokens, cloud access key ids, long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2, True),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]+", 32),
)
#: Formats that name themselves: key files, web tokens, and the keys of some services.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]+", 40),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("maps", r"AIza[A-Za-z0-9_-]+", 39),
)
SPAN = "array<struct<kind:string,start:int,end:int>>"

#: A query is a set of alternatives, each a set of trigrams; an empty alternative always holds.
Query = frozenset[frozenset[str]]
ALWAYS: Query = frozenset([frozenset()])


def _runs(parsed: Iterable) -> list[list[str | None]]:
    """What a match spells, for each combination of branches; None stands for anything."""
    found: list[list[str | None]] = [[]]
    for op, value in parsed:
        name = str(op)
        if name == "LITERAL":
            options: list[list[str | None]] = [[chr(value)]]
        elif name == "SUBPATTERN":
            options = _runs(value[-1])
        elif name == "BRANCH":
            options = [run for branch in value[1] for run in _runs(branch)]
        elif name == "MAX_REPEAT" and value[0] == 1:
            options = [[*run, None, *run] for run in _runs(value[2])]
        elif name == "MAX_REPEAT" and value[:2] == (0, 1):
            options = [[], *_runs(value[2])]
        elif name == "IN" and len(value) <= 8 and all(str(kind) == "LITERAL" for kind, _ in value):
            options = [[chr(c)] for _, c in value]
        else:
            options = [[None]]
        if len(found) * len(options) > 64:  # too many branches to tell apart: ask for nothing here
            options = [[None]]
        found = [a + b for a in found for b in options]
    return found


def trigram_query(pattern: str) -> Query:
    """The trigrams, in lower case, that a text must have for ``pattern`` to match."""
    alternatives = set()
    for run in _runs(_parser.parse(pattern)):
        pieces = "".join("\n" if c is None else c for c in run).lower().split("\n")
        alternatives.add(frozenset(p[i:i + 3] for p in pieces for i in range(len(p) - 2)))
    return ALWAYS if frozenset() in alternatives else frozenset(alternatives)


def postings(texts: list[bytes], trigrams: Iterable[str]) -> dict[str, set[int]]:
    """For each of ``trigrams``, which texts contain it."""
    wanted = sorted(trigrams)
    number = np.zeros(2**21, np.int16)
    for i, t in enumerate(wanted, 1):
        number[(ord(t[0]) << 14) | (ord(t[1]) << 7) | ord(t[2])] = i
    found: dict[str, set[int]] = {t: set() for t in wanted}
    for at, text in enumerate(texts):
        letters = np.frombuffer(text.lower(), np.uint8).astype(np.int32) & 0x7F  # more texts than needed at worst
        if len(letters) > 2:
            seen = number[(letters[:-2] << 14) | (letters[1:-1] << 7) | letters[2:]]
            for i in np.flatnonzero(np.bincount(seen, minlength=1)[1:]):
                found[wanted[i]].add(at)
    return found


def candidates(query: Query, lists: dict[str, set[int]], n_texts: int) -> set[int]:
    """The texts for which ``query`` holds, rarest trigrams first."""
    out: set[int] = set()
    for alternative in query:
        if not alternative:
            return set(range(n_texts))
        out |= set.intersection(*sorted((lists[t] for t in alternative), key=len))
    return out


def spans(text: Column, rules: Iterable[Rule] = BASE_RULES + MORE_RULES) -> Column:
    """Where each text has secrets: (kind, start, end) by start, then in the order of ``rules``.

    Positions count code points; ``end`` is exclusive.  The matches of one rule don't
    overlap, those of different rules may.  A null text has none.
    """
    rules = list(rules)

    @F.pandas_udf(SPAN)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        compiled = [(rule, rule.compiled(), trigram_query(rule.pattern)) for rule in rules]
        trigrams = {t for _, _, query in compiled for alternative in query for t in alternative}
        for batch in batches:
            texts = [t or "" for t in batch]
            lists = postings([t.encode("utf-8", "surrogatepass") for t in texts], trigrams)
            found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
            for order, (rule, expression, query) in enumerate(compiled):
                for at in candidates(query, lists, len(texts)):
                    found[at] += [
                        (m.start(), order, m.end()) for m in expression.finditer(texts[at])
                        if m.end(rule.group) - m.start(rule.group) >= rule.least
                    ]
            yield pd.Series([[{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in sorted(x)] for x in found])

    return scan(text)


def listed(found: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def of_kinds(found: Column, rules: Iterable[Rule]) -> Column:
    """The spans that ``rules`` found."""
    return F.filter(found, lambda s: s["kind"].isin([r.kind for r in rules]))
