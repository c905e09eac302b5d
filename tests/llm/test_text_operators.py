"""Text operators against brute force, round trips and known answers on small made-up rows."""

from __future__ import annotations

import random
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from prepflow.llm import (byte_pairs, contamination, language_id, near_duplicates, quotations, sharding, shingles,
                          sketches, token_counts, url_reputation, weak_quality)
from prepflow.llm.jobs import PIECES, read_documents, vocabulary_path

WORDS = [a + b for a, b in product("bcdfghjklmnprst", ("a", "en", "il", "oru", "ust"))]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def word_sets(text: str) -> set[tuple[str, ...]]:
    words = text.lower().split()
    return {tuple(words[i: i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_shingles_count_distinct_word_runs():
    for text in ("", "  ", "one", "a b c d e", "a b c d e a b c d e f", prose(1, 3_000), "É é\tß 😀 x y"):
        assert len(shingles.shingle_hashes(text)) == len(word_sets(text))
    assert (shingles.shingle_hashes("A b\n c D e") == shingles.shingle_hashes("a B c d  E")).all()
    assert len(shingles.shingle_hashes(None)) == 0


def test_byte_pairs_match_the_tokenizers_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(vocabulary_path())
    texts = ["", " ", "a  b", " a", "a ", "It's 12 o'clock, isn't it?\n\n\tYes!", "<|endoftext|>x <|endoftext|>", "x" * 700,
             "Grüße, 世界 😀​ é", "aaaa" * 60, prose(2, 400), None]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    codec = byte_pairs.BytePairCodec(spark, vocabulary_path())
    ids = rows.withColumn("ids", codec.encode(F.col("text")))
    found = ids.select("id", "ids", codec.decode(F.col("ids")).alias("back"), byte_pairs.token_count(F.col("ids"))).collect()
    for i, packed, back, n in found:
        want = library.encode(texts[i] or "", add_special_tokens=False).ids
        assert np.frombuffer(packed, "<u4").tolist() == want and n == len(want) and back == (texts[i] or "")


def test_short_and_long_merging_agree():
    encoder = byte_pairs.Encoder(byte_pairs.load_vocabulary(vocabulary_path()))
    for seed in range(100):
        word = bytes(random.Random(seed).choices(b"aabethn ", k=1 + seed % 50))
        (_, ids), = encoder.merge_short(np.frombuffer(word, np.uint8)[None])
        assert ids[0].tolist() == encoder.merge_long([encoder.vocabulary.byte_ids[b] for b in word])


def test_near_duplicates_equal_brute_force(spark):
    texts = {i: prose(i, 60 + i) for i in range(0, 40)}
    rng = random.Random(5)
    for i in range(40, 90):  # edited copies, and copies of copies
        words = texts[rng.randrange(i)].split()
        for _ in range(rng.randrange(3)):
            words[rng.randrange(len(words))] = "edited"
        texts[i] = " ".join(words)
    texts |= {90: None, 91: "", 92: "", 93: "two words", 94: "two words", 95: texts[0]}
    rows = [(i, t, "extra") for i, t in texts.items()] + [(None, texts[0], "extra")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, class_id string")
    found = {r.doc_id: r for r in near_duplicates.duplicate_classes(docs).collect()}
    assert len(found) == len(rows) and found[None].class_id is None
    root = {i: i for i in texts}
    links = dict.fromkeys(texts, 0)
    for a, b in combinations(texts, 2):
        x, y = word_sets(texts[a] or ""), word_sets(texts[b] or "")
        equal = texts[a] is not None and texts[a] == texts[b]
        near = not equal and bool(x and y) and len(x & y) >= 0.8 * len(x | y)
        if near or equal:
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = {i: new if r == old else r for i, r in root.items()}
    for text in set(texts.values()) - {None, ""}:
        others = sum(len(word_sets(text) & word_sets(o)) >= 0.8 * len(word_sets(text) | word_sets(o))
                     for o in set(texts.values()) - {None, "", text})
        links |= {i: others for i, t in texts.items() if t == text}
    assert {i: found[i].class_id for i in texts} == root
    assert {i: found[i].links for i in texts} == links
    kept = near_duplicates.one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {*root.values(), None}


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    base = prose(9, 200)
    docs = spark.createDataFrame([(i, f"{base} {WORDS[i]}") for i in range(50)], "doc_id long, text string")
    rows = near_duplicates.duplicate_classes(docs).collect()
    assert {(r.class_id, r.links) for r in rows} == {(0, 49)}
    assert near_duplicates.duplicate_classes(docs.limit(0)).collect() == []


def test_benchmark_items_are_found_in_long_documents(spark):
    items = [(1, prose(100, 12)), (2, prose(101, 40)), (3, "too short"), (4, None), (1, prose(102, 15))]
    most = " ".join(prose(101, 40).split()[:38])
    half = " ".join(prose(101, 40).split()[:20])
    docs = [(1, f"{prose(1, 5_000)} {items[0][1].upper()}\n{prose(2, 50)}"), (2, f"{prose(3, 90)} {most} {prose(4, 9)}"),
            (3, half), (4, None), (5, ""), (6, prose(5, 300)), (7, items[4][1]), (8, items[4][1]), (None, items[1][1])]
    documents = spark.createDataFrame(docs, "doc_id long, text string").withColumn("digest", F.lit("clash"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = contamination.contaminated_documents(documents, benchmark).collect()
    assert sorted((r.doc_id or 0, r.item_id) for r in found) == [(0, 2), (1, 1), (2, 2), (7, 1), (8, 1)]
    kept = contamination.without_items(documents, benchmark)
    assert kept.columns == documents.columns and {r.doc_id for r in kept.collect()} == {3, 4, 5, 6}
    assert contamination.without_items(documents, benchmark.limit(0)).count() == len(docs)


def test_quality_scorer_learns_from_votes_alone(spark):
    good = [". ".join(s.capitalize() for s in prose(i, 60).split(" b")) + "." for i in range(150)]
    bad = [" ".join(f"{w}***" for w in prose(i, 50).split()) for i in range(30)] + \
          [" ".join([w] * 40 + [v] * 30) for w, v in zip(WORDS, WORDS[30:60])] + \
          [" | ".join(prose(i, 40).split()) for i in range(30)]
    rows = [(t, 1) for t in good] + [(t, 0) for t in bad]
    docs = spark.createDataFrame(rows, "text string, good int")
    scorer = weak_quality.fit_quality(docs)
    judged = docs.select("good", (scorer.score(F.col("text")) >= weak_quality.ACCEPTED).cast("int").alias("own")).collect()
    assert sum(r.good == r.own for r in judged) >= 0.97 * len(rows)
    odd = spark.createDataFrame([(None,), (" ",)], "text string")
    assert [r[0] for r in odd.select(scorer.score(F.col("text"))).collect()] == [0.0, 0.0]
    assert weak_quality.fit_quality(docs.limit(0)).patterns == {}


def test_language_by_compression_on_held_out_documents(spark, tables):
    documents = read_documents(spark, tables["odd"])
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    dictionaries = language_id.learn_dictionaries(documents.where(~held_out))
    rows = (documents.where(held_out).where("length(text) > 100 and lang is not null")
            .select("lang", language_id.language(F.col("text"), dictionaries).alias("found")).collect())
    assert sum(r.lang == r.found.lang for r in rows) > 0.9 * len(rows)
    assert language_id.classify(None, ()) == language_id.classify("12 %", tuple(dictionaries.items())) == ("und", 0.0)
    assert language_id.learn_dictionaries(documents.limit(0)) == {}


def test_copies_of_a_text_take_one_place_in_a_dictionary(spark):
    texts = [(prose(i, 20), "xx") for i in range(30)]
    docs = spark.createDataFrame(texts, "text string, lang string")
    copies = docs.crossJoin(spark.range(1_000)).select("text", "lang")
    want = language_id.learn_dictionaries(docs, sample_texts=20)
    assert len(want["xx"].splitlines()) == 20 and language_id.learn_dictionaries(copies, sample_texts=20) == want


def test_sketches_estimate_likeness_and_merge():
    one, other = prose(1, 4_000), prose(2, 4_000)
    a, b, both = sketches.sketch(one), sketches.sketch(other), sketches.sketch(f"{one} {other}")
    assert sketches.containment(a, both) > 0.95 and sketches.containment(a, b) < 0.02
    assert abs(sketches.likeness(a, both) - 0.5) < 0.1
    assert sketches.containment(sketches.merged([a, b]), both) > 0.95
    assert sketches.sketch(None) == b"" and sketches.likeness(b"", b"") == 1.0 and sketches.sketch("word") != b""


def test_short_texts_are_found_in_long_ones():
    missed = 0
    for n in range(10, 41):
        for seed in range(10):
            text = prose(1_000 * n + seed, n)
            own, whole = sketches.sketch(text), sketches.sketch(f"{prose(seed, 2_000)} {text} {prose(seed + 50, 2_000)}")
            found = sketches.containment(own, whole)
            missed += np.isnan(found)
            assert found == 1 or n < 20 and np.isnan(found)
            assert sketches.containment(own, sketches.sketch(prose(seed, 2_000))) != 1
    assert missed < 5


def test_sketches_of_short_texts_compare_exactly():
    for seed in range(50):
        one = prose(seed, 24)
        other = " ".join([*one.split()[:16], *prose(seed + 50, 8).split()])
        a, b = word_sets(one), word_sets(other)
        assert sketches.likeness(sketches.sketch(one), sketches.sketch(other)) == len(a & b) / len(a | b) > 0


def test_merged_sketches_equal_the_sketch_of_all_shingles():
    parts = [prose(i, 8 * i) for i in range(1, 12)]
    for n in range(1, 12):
        hashes = np.unique(np.concatenate([shingles.shingle_hashes(p) for p in parts[:n]]))
        found = np.frombuffer(sketches.merged([sketches.sketch(p) for p in parts[:n]]), "<u8")
        assert found.tolist() == hashes[:max(sketches.LEAST, (hashes < 2 ** 63).sum())].tolist()


def test_a_new_shard_only_takes_rows_into_itself(spark):
    keys = spark.range(20_000).select(F.when(F.col("id") > 5, F.col("id")).alias("id"))
    shards = keys.select("id", sharding.shard_of(F.col("id"), [1, 1, 2]).alias("shard"),
                         sharding.shard_of(F.col("id"), [1, 1, 2, 1]).alias("grown"))
    counts = {r["shard"]: r["count"] for r in shards.groupBy("shard").count().collect()}
    assert abs(counts[2] - 10_000) < 400 and abs(counts[0] - 5_000) < 400
    assert shards.where("grown != shard and grown != 3").count() == 0
    slots = sharding.with_slots(shards, "shard", ["id"]).groupBy("shard").agg(
        F.min("slot"), F.max("slot") + 1, F.countDistinct("slot"), F.count("*")).collect()
    assert all(r[1] == 0 and r[2] == r[3] == r[4] for r in slots)


def test_token_counts_equal_the_best_of_all_segmentations(spark):
    scores = {"a": -2.0, "b": -2.5, "ab": -3.0, "ba": -3.5, "aba": -5.0, "▁": -1.0, "▁a": -2.6, "▁ab": -4.5}

    def best(word: str) -> tuple[float, int]:
        found = []
        for cuts in product((0, 1), repeat=len(word) - 1):
            at = [0, *(i + 1 for i, c in enumerate(cuts) if c), len(word)]
            parts = [word[i:j] for i, j in zip(at, at[1:])]
            if all(p in scores or len(p) == 1 for p in parts):
                size = [1 if p in scores else len(p.encode()) for p in parts]
                found.append((sum(scores.get(p, n * token_counts.UNKNOWN_BYTE) for p, n in zip(parts, size)), -sum(size)))
        return max(found)

    words = ["".join(w) for n in range(1, 6) for w in product("abé", repeat=n)]
    trie = token_counts.PrefixTrie(scores)
    assert trie.count(words) == [-best("▁" + w)[1] for w in words]
    assert trie.count([None, " ", "ab ab"]) == [0, 0, 2 * trie.count(["ab"])[0]]
    real = token_counts.load_scores(vocabulary_path(name=PIECES))
    rows = spark.createDataFrame([("the other",), (None,)], "text string")
    assert [r[0] for r in rows.select(token_counts.token_count(spark, F.col("text"), real)).collect()] == [2, 0]


def test_replies_link_to_what_they_quote(spark):
    # Made-up mail thread.
    rows = [("t", 1, "Shall we meet on Monday at the old mill?"), ("t", 2, "> Shall we meet on  monday\n> at the old mill?\n\nYes."),
            ("t", 3, "An unrelated remark."), ("t", 4, "> > Shall we meet on Monday at the old mill?\n> Yes.\n\nGood.\n\nBye."),
            ("t", 5, "> Nobody said this\nWhat?"), ("u", 6, "> Yes.\nOther conversation"), ("t", 7, None), ("t", None, ""),
            ("t", 8, "> An unrelated remark.")]
    found = quotations.link_replies(spark.createDataFrame(rows, "thread string, n int, text string"), "thread", "n").collect()
    got = {r.message: (r.parent, r.thread, r.text) for r in found}
    assert got == {1: (None, 1, rows[0][2]), 2: (1, 1, "Yes."), 3: (None, 3, rows[2][2]), 4: (2, 1, "Good.\n\nBye."),
                   5: (None, 5, rows[4][2]), 6: (None, 6, rows[5][2]), 7: (None, 7, None), None: (None, None, ""),
                   8: (3, 3, "")}


def test_only_quotes_of_earlier_messages_leave_a_text(spark):
    # Made-up thread with code and a mail from elsewhere.
    code = "  def f(x):\n      return x\n\n>>> print(f(1))\n1\n"
    rows = [("t", 1, code), ("t", 2, "> def f(x):\n>     return x\n\n    return  x + 1\n\n> From elsewhere\n\nSo?"),
            ("t", 3, "First.\n\n> So?\n\n\tThen\r\nlast.\n\n> > def f(x): return x"), ("t", 4, "A new matter"), ("t", 5, "> first.\nYes")]
    found = quotations.link_replies(spark.createDataFrame(rows, "thread string, n int, text string"), "thread", "n").collect()
    assert {r.message: (r.parent, r.thread, r.place, r.text) for r in found} == {
        1: (None, 1, 0, code), 2: (1, 1, 1, "    return  x + 1\n\n> From elsewhere\n\nSo?"),
        3: (2, 1, 2, "First.\n\n\tThen\r\nlast."), 4: (None, 4, 0, "A new matter"), 5: (3, 1, 3, "Yes")}


def test_places_in_long_threads_have_no_gaps(spark):
    # Made-up chat in which everybody answers the first message.
    rows = [("t", 0, "Who comes?")] + [("t", 7 * i, f"> Who comes?\nPerson {i}") for i in range(1, 900)]
    found = quotations.link_replies(spark.createDataFrame(rows, "thread string, n int, text string"), "thread", "n").collect()
    assert [(r.thread, r.place) for r in sorted(found, key=lambda r: r.message)] == [(0, i) for i in range(900)]


def test_replies_link_to_the_latest_of_repeated_messages(spark):
    # Made-up chat.
    rows = [("t", 1, "Thanks"), ("t", 2, "And the keys?"), ("t", 3, "thanks"), ("t", 4, "> Thanks\nWelcome."),
            ("t", 5, "> Thanks\n\nThanks"), ("t", 2_500, "> Thanks\nLate"), ("t", 2_501, "Thanks"), ("t", 2_502, "> thanks\nBye")]
    found = quotations.link_replies(spark.createDataFrame(rows, "thread string, n int, text string"), "thread", "n").collect()
    assert {r.message: (r.parent, r.thread) for r in found} == {
        1: (None, 1), 2: (None, 2), 3: (None, 3), 4: (3, 3), 5: (3, 3), 2_500: (5, 3), 2_501: (None, 2_501), 2_502: (2_501, 2_501)}


def test_host_reputation_shrinks_and_rules_come_first(spark):
    outcomes = [("spam.bad.net", False)] * 40 + [("a.good.com", True)] * 60 + [("b.good.com", True)] * 30 + \
               [("new.good.com", False)] + [("c.fair.org", i % 4 > 0) for i in range(40)] + [(None, True), ("x.org", None)]
    seen = spark.createDataFrame(outcomes, "host string, good boolean")
    rates = {r.host: r for r in url_reputation.host_reputation(seen).collect()}
    assert rates["spam.bad.net"].high < 0.5 < rates["a.good.com"].low
    assert 0.1 < rates["new.good.com"].rate < rates["b.good.com"].rate
    urls = ["http://SPAM.bad.net/x?y#z", "https://a.good.com/en/1", "ftp://www.a.good.com", "mailto:x", None,
            "http://unknown.io#a/b", "http://q.spam.bad.net/ok/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_reputation.judge_urls(pages, seen, {"good.com/": "allow", "a.good.com/en/": "block", "bad.net/ok": "allow"})
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found.collect()}
    assert got == {0: ("spam.bad.net", "/x", None, "block"), 1: ("a.good.com", "/en/1", "a.good.com/en/", "block"),
                   2: ("www.a.good.com", "", None, "allow"), 3: ("", "", None, "allow"), 4: ("", "", None, "allow"),
                   5: ("unknown.io", "", None, "allow"), 6: ("q.spam.bad.net", "/ok/1", "bad.net/ok", "allow")}
    assert url_reputation.judge_urls(pages, seen.limit(0), {}).where("verdict = 'allow'").count() == len(urls)


def test_hosts_without_outcomes_are_judged_by_their_domain_or_suffix(spark):
    outcomes = [(f"h{i}.bad.net", i % 10 == 0) for i in range(200)] + [("old.good.net", True)] * 300 + \
               [(f"www.site{i}.junk", False) for i in range(100)] + [(f"www.site{i}.org", True) for i in range(300)]
    seen = spark.createDataFrame(outcomes, "host string, good boolean")
    hosts = ["new.bad.net", "bad.net", "new.good.net", "new.other.junk", "new.other.org", "new.unseen"]
    pages = spark.createDataFrame([(i, f"http://{h}/a") for i, h in enumerate(hosts)], "page_id long, url string")
    found = {r.host: r for r in url_reputation.judge_urls(pages, seen, {}).collect()}
    assert {h: found[h].verdict for h in hosts} == {
        "new.bad.net": "block", "bad.net": "block", "new.good.net": "allow", "new.other.junk": "block",
        "new.other.org": "allow", "new.unseen": "allow"}
    assert found["new.bad.net"].rate < 0.2 and found["new.other.junk"].rate < 0.2
    before = {r.host: r.high for r in url_reputation.host_reputation(seen).collect()}
    named = seen.union(spark.createDataFrame([(h, None) for h in hosts], seen.schema))
    after = {r.host: r.high for r in url_reputation.host_reputation(named).collect()}
    assert {h: after[h] for h in before} == pytest.approx(before)


def test_one_bad_page_blocks_no_host(spark):
    # Each site is good or bad as a whole; four of five are good.
    sites = [(f"www.site{i}.com", i % 5 > 0) for i in range(300) for _ in range(3)]
    seen = sites + [("new.com", False)] + [("awful.com", False)] * 12 + [("shop.co.uk", True)] * 9 + [("bad.co.uk", False)] * 9
    found = {r.host: r for r in url_reputation.host_reputation(spark.createDataFrame(seen, "host string, good boolean")).collect()}
    assert found["new.com"].high > 0.5 > found["new.com"].low and found["awful.com"].high < 0.5
    assert found["www.site0.com"].rate < 0.4 and found["www.site1.com"].rate > 0.85
    assert found["bad.co.uk"].high < 0.5 < found["shop.co.uk"].low


def test_a_domain_with_one_host_adds_no_second_count(spark):
    seen = [(f"{host}site{i}.com", i % 3 > 0) for i in range(60) for _ in range(4) for host in ("www.",)]
    rates = {r.host: r.rate for r in url_reputation.host_reputation(spark.createDataFrame(seen, "host string, good boolean")).collect()}
    assert 0.05 < rates["www.site0.com"] < 0.3 and 0.8 < rates["www.site1.com"] < 0.97
