"""Small tables of made-up texts for the tests of the text operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, key int"
_SYLLABLES = ["ba", "ko", "ri", "te", "mu", "sa", "no", "li", "ve", "du"]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n))


def odd_rows(seed: int = 3) -> list[tuple]:
    """Prose with copies, near copies and repeated lines, nulls in every column and a very long text.

    The columns ``row`` and ``key`` clash with names that operators use themselves.
    """
    rng = random.Random(seed)
    rows = []
    for i in range(40):
        text = "\n".join(sentence(rng, rng.randint(6, 30)) for _ in range(rng.randint(1, 4)))
        rows.append((i, text, rng.choice(["en", "de", None]), rng.choice(["a", "a", "b", None]), len(text), "x", i))
    rows.append((40, rows[3][1], "en", "a", 1, "x", None))
    rows.append((41, rows[5][1].replace("ba", "ko", 1), "en", "b", 1, None, 1))
    rows += [(42, None, None, None, None, None, None), (43, "", "en", "a", 0, "", 0), (44, " \n\t\n ", "en", "a", 5, "", 0)]
    rows += [(None, "one text without an id", "en", "a", 22, "", 0)] * 2
    rows += [rows[7], (45, sentence(rng, 20_000), "en", "c", 1, "", 0), (46, "Été \U0001f600 ba", "fr", "\U0001f600", 1, "", 0)]
    return rows
