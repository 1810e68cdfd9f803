"""Operators that judge each text or page by itself, against plain Python versions."""

import re
from collections import Counter

import numpy as np
import pytest

from stallrisk.llm import repetition, simhash, syncmers
from stallrisk.llm.html_text import extract_text, main_text
from stallrisk.llm.repetition import measure_repetition

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Made-up texts: empty, blank, odd spaces, repeats, symbols, several alphabets, long.
TEXTS = ["", "   \n\t", "one", "a b c d e f g h i j k l m n o p q r s t u v", "x y z\nx y z\n\nq r\x0bs",
         "to be or not to be " * 9, "été # é|té & <b> " + "ü" * 40, "l1 a\nl2 b\nl1 a\nl1 a\n",
         " ".join(f"w{i * i % 7919}" for i in range(3000)), "same words here now " * 4000]


def slow_measures(text):
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(repeated))


def test_repetition_matches_plain_counts(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(100, None, None), (3, TEXTS[3], "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept_by string")
    found = measure_repetition(docs, ["doc_id", "kept_by"]).collect()
    assert len(found) == len(rows)
    for row, (_, text, _) in zip(sorted(found, key=lambda r: r.doc_id), sorted(rows, key=lambda r: r[0]), strict=True):
        assert tuple(row[2:7]) == slow_measures(text or "")
        assert row.base_failed == (row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words)
    kept = {r.doc_id for r in found if r.kept}
    assert kept == {3, 8}
    assert measure_repetition(docs.limit(0), ["doc_id"]).count() == 0


def test_many_short_repeats_are_rejected():
    text = " ".join(f"part {i} of it" + " again and again" * 3 for i in range(40)).encode()
    assert not repetition.measure([text])["kept"][0]


def test_fingerprint_bits_are_majorities():
    import xxhash

    for text in TEXTS:
        words = text.encode().lower().split()
        shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.simhash(text.encode()) == expected


def slow_syncmers(text):
    data = np.frombuffer(text, np.uint8)
    k, s = syncmers.K, syncmers.S
    start = np.arange(max(0, len(data) - s + 1))
    piece = syncmers.byte_hashes(data, start, start + s)
    inner = k - s + 1
    return [i for i in range(len(data) - k + 1)
            if min(piece[i:i + inner]) in (piece[i], piece[i + inner - 1])]


@pytest.mark.parametrize("step", [1 << 20, 100])
def test_anchors_are_closed_syncmers_and_stay_close(monkeypatch, step):
    monkeypatch.setattr(syncmers, "_STEP", step)
    for text in TEXTS[3:9]:
        data = text.encode()
        if len(data) >= syncmers.K:
            position, _ = syncmers.anchors(data)
            assert position.tolist() == slow_syncmers(data)
            assert np.diff(position).max(initial=0) <= syncmers.K - syncmers.S


def test_likeness_follows_shared_text():
    rng = np.random.default_rng(1)
    a, b = ("".join(rng.choice(list("abcdefgh "), 4000)) for _ in range(2))
    of = lambda t: syncmers.fingerprint(t.encode())
    assert syncmers.likeness(of(a), of(a)) == 1.0 == syncmers.likeness(of(""), of(""))
    assert syncmers.likeness(of(a), of(b)) < 0.05
    assert 0.4 < syncmers.likeness(of(a), of(a[:2000] + b[:2000])) < 0.6
    assert syncmers.likeness(of(a), of("moved " + a)) > 0.95


def test_fingerprints_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", ""), (3, "ab", "ab"), (3, "ab", "ab")],
                                 "doc_id long, text string, other string")
    rows = syncmers.fingerprint_texts(docs, ["doc_id"], others=("other",)).orderBy("doc_id").collect()
    assert [r.fingerprint for r in rows[:2]] == ["", ""] and rows[2] == rows[3]
    assert [r.other_likeness for r in rows] == [0.0, 1.0, 1.0, 1.0]


#: A made-up page with every kind of part that is not main text.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body>
<header><h2>Site</h2></header><nav><ul><li><a href=/>Home</a><li><a href=/x>More</a></ul></nav>
<div class="cookie-notice">We use cookies.</div><div class='ad'>Buy this now, it is really very cheap today.</div>
<article><h1>Caf&eacute; &amp; bar</h1><p>First   long
paragraph, <b>bold<br>and</b> plain text.<p>Short.<script>var a = "<p>no</p>";</script>
<form><input><button>Send</button></form><aside>Read also</aside><p>Last one, &#8220;quoted&#8221;.</article>
<div id="comments"><p>Reader: I do not agree with any of this long article at all.</div>
<footer>&copy; 2024</footer></body></html>"""


def test_page_text_without_boilerplate(spark):
    expected = "Café & bar\nFirst long paragraph, bold and plain text.\nShort.\nLast one, “quoted”."
    assert main_text(PAGE) == expected
    pages = spark.createDataFrame([(1, PAGE), (2, None), (3, ""), (4, "just text"), (5, "<p>a<p")],
                                  "page_id long, html string")
    rows = {r.page_id: r.text for r in extract_text(pages, ["page_id"]).collect()}
    assert rows == {1: expected, 2: "", 3: "", 4: "just text", 5: "a<p"}


def test_region_without_article_is_chosen_by_text_ratio():
    links = "".join(f"<p><a href=/{i}>go {i}</a></p>" for i in range(12))
    prose = "".join(f"<p>{'many words in a plain sentence ' * 6}{i}</p>" for i in range(6))
    found = main_text(f"<body><div>{links}</div><div>{prose}</div></body>")
    assert found.count("\n") == 5 and "go 3" not in found


def test_unclosed_paragraphs_and_items_end_where_the_next_begins():
    page = ("<body><article><p class='ad'>Made-up advert.<p>The first paragraph of this text."
            "<ul><li class='promo'>Made-up offer.<li>An item that belongs to the text.</ul></article>")
    assert main_text(page) == "The first paragraph of this text.\nAn item that belongs to the text."
