"""Operators over whole tables, against brute force on small made-up rows."""

import datetime as dt
import itertools
import json
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stallrisk.llm import jobs
from stallrisk.llm.components import connected_components
from stallrisk.llm.context_tree import ValuesByKey, score_texts, stored_blocks
from stallrisk.llm.mixing import mix_sources
from stallrisk.llm.packing import SumOfSquares, pack, pack_documents
from stallrisk.llm.resharding import move_documents, solve_transfers, with_places
from stallrisk.llm.revisits import resolve_revisits
from stallrisk.llm.simhash import link_shards, near_duplicate_groups, near_links, simhash
from stallrisk.llm.url_rules import judge_urls, page_links
from stallrisk.llm.urls import resolved, unescaped

rng = random.Random(5)
VOCABULARY = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(300)]


def prose(n):
    return " ".join(rng.choice(VOCABULARY) for _ in range(n))


def groups_of(pairs, nodes):
    top = {n: n for n in nodes}
    for _ in nodes:
        for a, b in pairs:
            top[a] = top[b] = min(top[a], top[b])
    return top


def test_components_of_chains_stars_and_loops(spark):
    pairs = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(50, 50), (60, 61), (61, 60)]
    edges = spark.createDataFrame([*pairs, (None, 3), (7, None)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == groups_of(pairs, {n for p in pairs for n in p})
    assert connected_components(edges.limit(0)).count() == 0


@pytest.mark.parametrize("tree_size", [8192, 16])
def test_near_links_connect_what_brute_force_connects(spark, monkeypatch, tree_size):
    monkeypatch.setattr("stallrisk.llm.simhash.TREE_SIZE", tree_size)
    base = [rng.getrandbits(64) for _ in range(40)]
    prints = sorted({b ^ sum(1 << rng.randrange(64) for _ in range(rng.randint(0, 5)))
                     & (2**64 - 1) for b in base for _ in range(8)} | {0, 2**64 - 1})
    signed = [p - 2**64 if p >> 63 else p for p in prints]
    links = near_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()
    near = [(a, b) for i, a in enumerate(signed) for b in signed[:i] if ((a ^ b) % 2**64).bit_count() <= 4]
    assert groups_of([(r.a, r.b) for r in links], signed) == groups_of(near, signed)
    assert all(r.a in signed and r.b in signed for r in links)


def test_one_group_of_near_copies_gives_few_links():
    prints = np.array([1 << i | 1 << j for i in range(60) for j in range(i)], np.uint64)
    everywhere = np.ones(len(prints), bool)
    a, _ = link_shards(prints, np.zeros(len(prints), np.int64), everywhere, everywhere)
    assert len(a) == len(prints) - 1


def test_near_duplicate_groups_with_odd_rows(spark):
    long = prose(900)
    rows = [(5, long), (3, long + " end"), (9, prose(900)), (4, None), (2, ""), (5, long), (None, "only words here now")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert (simhash(long.encode()) ^ simhash((long + " end").encode())).bit_count() <= 4
    found = sorted((r.doc_id or 0, r.component_id) for r in near_duplicate_groups(docs).collect())
    assert found == [(0, None), (2, 2), (3, 3), (4, 2), (5, 3), (5, 3), (9, 9)]


def test_mix_meets_targets(spark):
    sizes = {"a": 400, "b": 300, "c": 300, None: 5}
    rows = [(1000 * k + i, prose(rng.randint(1, 60)), s, "x")
            for k, (s, n) in enumerate(sizes.items()) for i in range(n)]
    rows += [(9000, None, "a", "x"), (9001, "", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target_name string")
    found = mix_sources(docs, ["doc_id", "source", "target_name"]).collect()
    size = {s: sum(len((r[1] or "").split()) for r in rows if r[2] == s) for s in sizes}
    target, weights, room = {}, dict(zip(["a", "b", "c", None], [5, 2, 1, 5], strict=True)), 1.5 * sum(size.values())
    while True:  # share again what goes above twice a source's size
        level = room / sum(w for s, w in weights.items() if s not in target)
        full = [s for s, w in weights.items() if s not in target and level * w > 2 * size[s]]
        if not full:
            break
        for s in full:
            target[s] = 2 * size[s]
            room -= target[s]
    target |= {s: level * w for s, w in weights.items() if s not in target}
    assert len(found) == len(rows)
    for s in sizes:
        own = [r for r in found if r.source == s]
        assert own[0].target == pytest.approx(target[s]) and own[0].source_size == size[s]
        assert abs(sum(r.taken for r in own) - target[s]) <= 10
        assert all(r.taken == r["size"] * r.copies <= 2 * r["size"] for r in own)
    again = mix_sources(docs.repartition(7), ["doc_id"]).collect()
    assert sorted((r.doc_id, r.taken) for r in again) == sorted((r.doc_id, r.taken) for r in found)
    assert mix_sources(docs.limit(0), ["doc_id"]).count() == 0


def test_sum_of_squares_picks_the_best_level():
    filling = SumOfSquares(10)
    for size in (4, 4, 4, 7, 3, 6, 2, 5, 1, 8, 6):
        def after(level):
            n = filling.levels.copy()
            n[level] -= level > 0
            n[level + size] += level + size < 10
            return int((n[1:10] ** 2).sum())
        open_levels = [0, *np.flatnonzero(filling.levels[1:10 - size + 1]) + 1]
        assert after(filling.place(size)) == min(map(after, open_levels))
        filling.add(("d", 0, b"", size), size)


def test_pack_keeps_every_token_once():
    texts = {i: np.arange(rng.randint(1, 300), dtype="<u4").tobytes() for i in range(200)}
    windows = list(pack(iter(texts.items()), 64))
    held = {}
    for window in windows:
        for key, start, ids, total in window:
            assert ids == texts[key][4 * start:4 * start + len(ids)] and total == len(texts[key]) // 4
            held.setdefault(key, []).extend(range(start, start + len(ids) // 4))
    assert all(sorted(held[i]) == list(range(len(t) // 4)) for i, t in texts.items())
    assert sum(sum(len(p[2]) for p in w) < 256 for w in windows) <= 1


def test_packed_ids_are_the_tokenizers(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    path, ranks = (os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k" + end) for end in (".json", ".tiktoken"))
    texts = ["", None, "Hello  wide   world\n\n x", "it's 12 o'clock, don't\t go   été", " lead", prose(5000), "a  b \n c"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    held = {}
    for r in pack_documents(docs, ["doc_id"], ranks).orderBy("doc_id", "start").collect():
        held.setdefault(r.doc_id, bytearray()).extend(r.token_ids)
    for i, t in enumerate(texts):
        ids = Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids + [1]
        assert bytes(held[i]) == np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("size", [1, 2, 5000])
def test_values_are_found_whichever_key_has_the_place(size):
    keys = np.random.default_rng(3).permutation(size).astype(np.uint64) ** np.uint64(5)
    known = ValuesByKey(keys, np.arange(size))
    assert size < 5000 or len(np.unique(known.at)) < size  # some keys share a place
    assert (known.of(np.tile(keys, 2)) == np.tile(np.arange(size), 2)).all()
    assert len(known.of(keys[:0])) == 0


def test_context_tree_learns_and_stays_a_distribution(spark):
    rows = [(i, prose(80), i % 5 == 1) for i in range(300)] + [(900, None, False), (901, "", None), (902, "Zq9 é", True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held boolean")
    found = {r.doc_id: r for r in score_texts(docs, "held").collect()}
    assert len(found) == len(rows)
    held = [found[i] for i in range(300) if i % 5 == 1]
    assert np.mean([r.bits_per_byte for r in held]) < 2.5 and all(r.score < 0 for r in found.values())
    assert found[900].n_tokens == 1 == found[901].n_tokens and found[902].n_known == 1
    other = score_texts(docs, "held", block=F.col("doc_id") % 7).collect()
    assert all(r.score == pytest.approx(found[r.doc_id].score) for r in other)
    # All one-byte ends of one context share probability 1.
    starts = [chr(c) for c in range(33, 127) if not chr(c).isupper()]
    ends = spark.createDataFrame([(i, "ab" + c, True) for i, c in enumerate([*starts])] + [(999, prose(400), False)],
                                 "doc_id long, text string, held boolean")
    total = sum(10 ** r.score for r in score_texts(ends, "held").collect() if r.doc_id != 999)
    assert 0 < total < 1


def test_stored_blocks_are_bounded_by_bytes(spark):
    sizes = [10] * 500 + [400] * 40 + [5000, 5000, 10, None, 10]
    docs = spark.createDataFrame([(f, i, "x" * n if n is not None else None) for f in "ab" for i, n in enumerate(sizes)],
                                 "file string, row long, text string")
    blocks = {}
    for r in stored_blocks(docs, "file", "row", 1000).collect():
        blocks.setdefault(r.block, []).append((r.file, r.row, len(r.text or "")))
    assert sum(map(len, blocks.values())) == 2 * len(sizes)
    for rows in blocks.values():
        assert len({f for f, _, _ in rows}) == 1
        assert len(rows) == 1 or sum(n for _, _, n in rows) < 2000
        places = sorted(i for _, i, _ in rows)
        assert places == list(range(places[0], places[-1] + 1))
    assert len(blocks) < 2 * 35


def test_transfers_move_as_little_as_possible():
    plan = solve_transfers({"a": 100, "b": 20, "c": 30}, [], 2)
    moved = sum(end - begin for name, begin, end, to in plan.blocks if plan.own.get(name) != to)
    assert moved == pytest.approx(100 - 75 + 20)
    for shard in range(2):
        assert sum(e - b for _, b, e, to in plan.blocks if to == shard) == pytest.approx(75)


@pytest.mark.parametrize("sizes", [(6, 0, 0), (5, 1, 2, 1), (3, 3, 3), (1, 8), (4, 4, 1), (2, 2, 2, 2, 1)])
def test_no_cheaper_transfer_exists(sizes):
    """Every way to deal single bytes to three equal shards, which may each continue any old one."""
    old = {f"f{i}": n for i, n in enumerate(sizes)}
    plan = solve_transfers(old, [], 3)
    moved = sum(end - begin for name, begin, end, to in plan.blocks if plan.own.get(name) != to)
    origin = [name for name, n in old.items() for _ in range(n)]
    deals = [Counter(zip(origin, d)) for d in itertools.product(range(3), repeat=len(origin))
             if all(d.count(s) == len(origin) // 3 for s in range(3))]
    continued = list(itertools.permutations([*old, None, None], 3))
    deals = {tuple(sorted(d.items())) for d in deals}
    assert moved == min(len(origin) - sum(dict(d).get((name, s), 0) for s, name in enumerate(names))
                        for d in deals for names in continued)


def test_move_documents_of_any_length(spark, tmp_path):
    """Long texts, a missing text and file, and the table's own columns shard, Slot and slot_."""
    rows = [(i, prose(rng.choice([1, 5, 20, 300])), f"f{min(i % 9, 3)}", i, "a", "b") for i in range(600)]
    rows += [(700, None, None, 1, None, None), (701, prose(5000), "f2", 700, "a", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, file string, shard long, Slot string, slot_ string")
    place = F.row_number().over(Window.partitionBy("file").orderBy("doc_id")) - 1
    docs = with_places(docs.withColumn("place", place), F.col("file"), F.col("place")).drop("place").cache()
    moved = move_documents(docs, str(tmp_path / "new"), 4)
    found = moved.collect()
    assert sorted((r.doc_id, r.text or "", r.file or "", r.shard_, r.Slot__ or "", r.slot_ or "") for r in found) == [
        (i, t or "", f or "", n, a or "", b or "") for i, t, f, n, a, b in rows]
    load = [sum(len(r.text or "") + 1 for r in found if r.shard == s) for s in range(4)]
    assert max(load) - min(load) < 0.05 * sum(load) / 4
    for s in range(4):
        assert sorted(r.slot for r in found if r.shard == s) == list(range(sum(r.shard == s for r in found)))
    written = spark.read.parquet(str(tmp_path / "new")).collect()
    places = {r.doc_id: (r.text, r.shard, r.slot) for r in found}
    assert all(places[r.doc_id] == (r.text, r.shard, r.slot) for r in written)
    assert {r.doc_id for r in found if r.moved} <= {r.doc_id for r in written}
    assert move_documents(docs.limit(0), str(tmp_path / "none"), 4).count() == 0


def test_equal_shards_are_stored(spark, tmp_path):
    """Three files become 16 shards; repeated and missing ids are moved like all others."""
    rows = [(None if i % 50 == 0 else i // 2, prose(5), f"s{i}") for i in range(3000)]
    for part in (rows[:1500], rows[1500:2900], rows[2900:]):
        spark.createDataFrame(part, "doc_id long, text string, source string").coalesce(1).write.mode(
            "append").parquet(str(tmp_path / "documents.parquet"))
    found = jobs.equal_shards(spark, str(tmp_path))
    folders = {f.rsplit("/shard=", 1)[0] for f in found.inputFiles() if "/shard=" in f}
    assert len(folders) == 1
    stored = spark.read.parquet(*folders).collect()
    assert Counter((r.doc_id, r.text, r.source) for r in stored) == Counter(rows)
    assert Counter((r.doc_id, r.text_crc32, r.shard, r.slot) for r in found.collect()) == Counter(
        (r.doc_id, zlib.crc32(r.text.encode()), r.shard, r.slot) for r in stored)
    assert {r.shard for r in stored} == set(range(16))


def test_shards_without_change_are_not_written(spark, tmp_path):
    """Of three shards, b gives 50 documents to c, and a is right as it is."""
    rows = [(i, "some text", name, n) for i, (name, n) in enumerate(
        (name, n) for name, size in (("a", 100), ("b", 150), ("c", 50)) for n in range(size))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, old_shard string, old_slot long")
    found = move_documents(docs, str(tmp_path / "new"), 3).collect()
    assert {r.doc_id for r in spark.read.parquet(str(tmp_path / "new")).collect()} == set(range(100, 300))
    assert len(found) == 300 and sum(r.moved for r in found) == 50
    assert all(r.slot == r.old_slot and not r.moved for r in found if r.old_shard == "a")
    for shard in range(3):
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(100))


def test_url_rules_reach_aliases(spark):
    pages = spark.createDataFrame([
        (1, "http://a.net/x"), (2, "https://b.com/y"), (3, "http://X.Example.net/en/1"), (4, "http://c.com/z"),
        (5, None), (6, "no url"), (7, "http://notnet/x"), (8, "http://example.com/de/q?x"), (9, "http://a.net")],
        "page_id long, url string")
    links = spark.createDataFrame([("http://a.net/x", "https://b.com/y"), ("http://c.com/z", "https://b.com/q"),
                                   ("https://b.com/q", "http://X.Example.net/en/1"), ("http://c.com/z", "http://a.net/w"),
                                   (None, "http://a.net/x")], "a string, b string")
    found = {r.page_id: (r.host, r.rule, r.verdict) for r in judge_urls(pages, links).collect()}
    assert found == {
        1: ("a.net", "net/", "block"), 2: ("b.com", None, "block"), 3: ("x.example.net", "example.net/en/", "allow"),
        4: ("c.com", None, "allow"), 5: ("", None, "allow"), 6: ("", None, "allow"), 7: ("notnet", None, "allow"),
        8: ("example.com", "example.com/de/", "block"), 9: ("a.net", None, "allow")}


def test_linked_addresses_that_are_no_pages_decide(spark):
    canonical, refresh = '<link rel="canonical" href="%s">', '<meta http-equiv="refresh" content="0; url=%s">'
    pages = spark.createDataFrame([
        (1, "http://a.com/x", refresh % "https://blocked.net/y"), (2, "http://b.com/x", canonical % "http://c.org/fr/1"),
        (3, "http://d.com/x", canonical % "http://e.com/y"), (4, "http://f.com/x", None)],
        "page_id long, url string, html string")
    found = {r.page_id: (r.verdict, r.alias_verdict) for r in judge_urls(pages, page_links(pages)).collect()}
    assert found == {1: ("block", "block"), 2: ("allow", "allow"), 3: ("allow", None), 4: ("allow", None)}


def test_relative_links_stay_on_their_host(spark):
    canonical = '<link rel="canonical" href="%s">'
    pages = spark.createDataFrame([
        (1, "http://a.net/x", canonical % "/home"), (2, "http://b.com/x", canonical % "/home"),
        (3, "http://example.com/a/b", canonical % "../de/c"), (4, "http://c.com/x", canonical % "//a.net/home")],
        "page_id long, url string, html string")
    found = {r.page_id: r.verdict for r in judge_urls(pages, page_links(pages)).collect()}
    assert found == {1: "block", 2: "allow", 3: "block", 4: "block"}
    base = "http://a.com/b/c/d?q#f"
    links = {"g": "http://a.com/b/c/g", "./g/": "http://a.com/b/c/g/", "..": "http://a.com/b/", "../../../g?x=../y":
             "http://a.com/g?x=../y", "?y": "http://a.com/b/c/d?y", "#s": base, "//h.org": "http://h.org",
             "/": "http://a.com/", "https://h.org/a/./b": "https://h.org/a/b", "mailto:x": None}
    rows = spark.createDataFrame([(k, base) for k in links], "link string, base string")
    assert {r.link: r.full for r in rows.select("link", resolved(F.col("link"), F.col("base")).alias("full")).collect()} == links


def test_links_with_character_references(spark):
    texts = ["http://b.com/p?a=1&amp;b=2", "&#38;&#x1F600;&#XE9;", "a&b;&amp;lt;&", "&#xD800;&#0;&#9999999;", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(unescaped(F.col("t")).alias("t")).collect()
    assert [r.t for r in rows] == ["http://b.com/p?a=1&b=2", "&\U0001F600\u00e9", "a&b;&lt;&", texts[3], "", None]
    pages = spark.createDataFrame([
        (1, "http://a.net/x", '<link rel="canonical" href="http://b.com/p?a=1&amp;b=2">'),
        (2, "http://b.com/p?a=1&b=2", "")], "page_id long, url string, html string")
    assert {r.page_id: r.verdict for r in judge_urls(pages, page_links(pages)).collect()} == {1: "block", 2: "block"}


def test_verdicts_of_random_links(spark):
    """Pages that any links connect, followed link by link."""
    hosts = ["a.net", "b.org/fr", "c.com", "d.com", "example.com/de", "example.net/en", "e.io"]
    urls = [f"http://{h}/{i}" for i, h in enumerate(hosts * 12)]
    pairs = [(rng.choice(urls), rng.choice(urls)) for _ in range(45)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    group = groups_of(pairs, urls)
    own = {u: "block" if "a.net" in u or "/de/" in u else "allow" if "/fr/" in u or "/en/" in u else None for u in urls}
    passed = {}
    for u in urls:
        passed.setdefault(group[u], set()).add(own[u])
    want = {i: own[u] or ("block" if "block" in passed[group[u]] and "allow" not in passed[group[u]] else "allow")
            for i, u in enumerate(urls)}
    found = judge_urls(pages, spark.createDataFrame(pairs, "a string, b string")).collect()
    assert {r.page_id: r.verdict for r in found} == want


def test_random_revisits(spark):
    """Against a search through all earlier captures of the page. Made-up captures."""
    start = dt.datetime(2024, 1, 1)
    rows = [(i, f"http://a.com/{rng.randrange(4)}", start + dt.timedelta(hours=rng.randrange(200)),
             rng.choice(["response", "revisit"]), rng.choice(["t1", "t2", None]), None,
             rng.choice([None, {}, {"date": str(i), "server": str(i)}]), f"p{i}") for i in range(300)]
    records = spark.createDataFrame(rows, "record_id long, url string, captured_at timestamp, kind string, etag string, "
                                          "last_modified timestamp, headers map<string,string>, payload_digest string")
    want = {}
    for i, url, at, kind, tag, _, headers, _ in rows:
        if kind == "revisit":
            before = max((r for r in rows if r[1] == url and r[3] == "response" and r[2] < at),
                         key=lambda r: (r[2], r[0]), default=None)
            if before is None:
                want[i] = (None, "missing", None)
            elif tag is None or before[4] is None:
                want[i] = (before[0], "unverified", None)
            elif tag != before[4]:
                want[i] = (before[0], "changed", None)
            else:
                dated = {k: v for k, v in (headers or {}).items() if k == "date"}
                want[i] = (before[0], "resolved", {**(before[6] or {}), **dated})
    assert {r.record_id: (r.refers_to, r.outcome, r.headers) for r in resolve_revisits(records).collect()} == want


def test_revisits_resolve_to_the_latest_earlier_response(spark):
    day = lambda n, h=0: dt.datetime(2024, 1, 1 + n, h)
    url = "http://a.com/p"
    rows = [  # made-up captures
        (1, url, day(0), "response", "t1", None, {"date": "d1", "server": "s1"}, "p1"),
        (2, url + "#x", day(3), "revisit", "W/t1", None, {"date": "d2", "server": "s2"}, None),
        (3, url, day(3, 5), "response", "t2", None, {}, "p2"),
        (4, "https://www.a.com/p/", day(3, 6), "revisit", "t1", None, None, None),
        (5, url, day(3, 5), "revisit", "t1", None, {}, None),
        (6, "http://b.com/", day(1), "revisit", "t1", None, {}, None),
        (7, None, day(1), "revisit", "t1", None, {}, None),
        (8, url, day(9), "revisit", None, day(0), {}, None)]
    records = spark.createDataFrame(rows, "record_id long, url string, captured_at timestamp, kind string, etag string, "
                                          "last_modified timestamp, headers map<string,string>, payload_digest string")
    found = {r.record_id: (r.refers_to, r.outcome, r.payload_digest) for r in resolve_revisits(records).collect()}
    assert found == {2: (1, "resolved", "p1"), 4: (3, "changed", None), 5: (1, "resolved", "p1"),
                     6: (None, "missing", None), 7: (None, "missing", None), 8: (3, "unverified", None)}
    headers = resolve_revisits(records).where("record_id = 2").first().headers
    assert headers == {"date": "d2", "server": "s1"}


def test_pipeline_stages_keep_the_documents_columns(spark, tmp_path):
    import corpus_pipeline

    long = prose(400)
    rows = [(i, prose(rng.randint(30, 200)), f"s{i % 3}", json.dumps(i), True) for i in range(80)]
    rows += [(90, long, "s1", "a", None), (91, long, None, "b", False), (91, long, None, "b", False), (92, None, "s1", None, None),
             (None, prose(60), None, None, None), (93, "spam " * 90, "s2", "c", True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string, kept boolean")
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, "")
        if name != "packing":
            assert found.dtypes == docs.dtypes
        found.write.parquet(str(tmp_path / name.replace(" ", "-")))
        docs = spark.read.parquet(str(tmp_path / name.replace(" ", "-")))
        if name == "near duplicates":
            ids = [r.doc_id for r in docs.collect()]
            assert len(ids) == 82 and set(ids) == {*range(80), 90, None}
            assert {r["size"] for r in docs.where("doc_id < 80").collect()} == {json.dumps(i) for i in range(80)}
    assert docs.count()
