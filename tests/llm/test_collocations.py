"""Collocations against plain counting of all phrases."""

import random
import re
from collections import Counter, defaultdict

import pytest

from stallrisk.llm import collocations
from stallrisk.llm.collocations import mine_collocations


def plain_collocations(rows: list[tuple], at_least: int, top: int) -> list[tuple]:
    f, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for size in range(1, 5):
                f[lang].update(tuple(found[i:i + size]) for i in range(len(found) - size + 1))
    out = []
    for lang, count in f.items():
        usual = {p: a for p, a in count.items() if len(p) > 1 and a >= at_least}
        covered = {longer[i:j] for longer, a in usual.items() for i in range(len(longer))
                   for j in range(i + 2, len(longer) + 1)
                   if j - i < len(longer) and 100 * a >= 80 * count[longer[i:j]]}
        scored = []
        for p, a in usual.items():
            if p not in covered:
                score, k = min((2000000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


def made_up_texts() -> list[tuple]:
    """Texts of few words with set phrases, copies, runs of one word, odd spaces and missing values."""
    rng = random.Random(11)
    words = [*"abcdefghij", "été", "Ñu", "x-y"]
    passage = " ".join(rng.choices(words, k=300))
    rows = [(None, "en"), ("", None), (" \t.\n", "en"), ("a " * 5000, "en"), ("b", "de")]
    for i in range(120):
        parts = rng.choices([*words, "New York  City", "as\twell as", "a.b", "c,", "d\r\n", "\x0be!"], k=rng.randint(1, 150))
        rows.append((" ".join(parts) + passage * (i % 5 == 0), rng.choice(["en", "en", "de", None, "und"])))
    return rows + rows[:40]


@pytest.mark.parametrize("spacing, top", [(32, 2000), (2, 15)])
def test_matches_plain_counting(spark, spacing, top):
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, 7) for r in rows], "text string, lang string, n int").repartition(5)
    found = sorted(map(tuple, mine_collocations(docs, top=top, spacing=spacing).collect()))
    assert found == plain_collocations(rows, 30, top)


def test_blanks_and_marks_do_not_part_equal_passages(spark):
    rows = [("One two,three", "en"), ("one\t two;three", "en"), ("ONE  two!three", "en"), ("one two three", "en")]
    chunks = collocations.parse_chunks(spark.createDataFrame(rows, "text string, lang string"))
    assert sorted((bytes(r.chunk), r.n) for r in chunks.collect()) == [(b"one two\nthree", 3), (b"one two three", 1)]


def test_no_texts(spark):
    assert mine_collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_scores_stay_exact_beyond_64_bits(spark):
    big = 2**62
    counts = spark.createDataFrame([("en", "a", 1, big), ("en", "b", 1, big - 3), ("en", "a b", 2, big - 3)],
                                   "lang string, phrase string, size int, f long")
    row = collocations.score_phrases(counts).first()
    assert row.score == 2000000 * (big - 3) // (2 * big - 3)
