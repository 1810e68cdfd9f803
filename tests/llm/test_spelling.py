"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

import numpy as np
import pytest

from stallrisk.llm import spelling
from stallrisk.llm.spelling import group_variants, letter_runs


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter makes the words equal."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_groups(words: list[str]) -> dict:
    counts = {w: n for w, n in Counter(w for w in words if w and len(w) >= 7).items() if n >= 2}
    form, out = {}, {}
    for w, n in counts.items():
        others = sorted((-counts[v], v) for v in counts if near(w, v))
        form[w] = others[0][1] if others and -others[0][0] >= 10 * n else None
        out[w] = (n, len(others))
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, *out[w], counts.get(form[w]))
    return out


def made_up_words(seed: int) -> list[str]:
    """Words over few letters and their misspellings, so that many are near, with ties."""
    rng = random.Random(seed)
    words = []
    for _ in range(60):
        base = "".join(rng.choices("abé", k=rng.randint(6, 12)))
        words += [base] * rng.choice([1, 2, 30, 400])
        for _ in range(8):
            i = rng.randrange(len(base))
            words += [base[:i] + rng.choice(["", "a", "bé", "ñ"]) + base[i + 1:]] * rng.choice([1, 2, 2, 25])
    return words


@pytest.mark.parametrize("seed", [1, 2])
def test_variants_match_all_pairs(spark, seed):
    words = made_up_words(seed)
    rows = spark.createDataFrame([(w, 1) for w in [*words, None, "", "x" * 3000, "x" * 3000]], "word string, n int")
    found = {r.word: tuple(r)[1:] for r in group_variants(rows).collect()}
    assert found == plain_groups([*words, "x" * 3000, "x" * 3000])


def test_large_group_is_compared_in_blocks(monkeypatch):
    monkeypatch.setattr(spelling, "_BLOCK", 1000)
    rng = random.Random(5)
    words = sorted({"".join(rng.choices("abcdefgh", k=rng.choice([4, 5]))) for _ in range(3000)})
    letters = np.pad(np.array(words).view(np.uint32).reshape(len(words), 5), ((0, 0), (0, 1)))
    letters = np.where(letters, letters - 96, 0)
    count, best = spelling._near_in_groups(letters, 9, np.zeros(len(words), int), np.zeros(len(words), bool),
                                           np.zeros(len(words), int))
    for i in range(0, len(words), 97):
        others = [j for j, w in enumerate(words) if near(words[i], w)]
        assert (count[i], best[i]) == (len(others), others[0] if others else -1)


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Été-ÑANDÚ abc9Déf_ × x"), (2, None), (3, "")], "doc_id long, text string")
    assert [(r.doc_id, r.run) for r in letter_runs(docs, ["doc_id"]).collect()] == [
        (1, w) for w in ("Été", "ÑandÚ", "abc", "déf", "×", "x")]
    assert [r.run for r in letter_runs(docs, [], min_length=4).collect()] == ["ÑandÚ"]


def test_no_words(spark):
    assert group_variants(spark.createDataFrame([], "word string")).count() == 0
