"""Each corpus operator against a plain version, on small rows with odd cases."""

from __future__ import annotations

import math
import random
import re
import time
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from bazaar.llm.decontamination import contamination, uncontaminated
from bazaar.llm.html_text import extract_main_text, main_text
from bazaar.llm.language import identify_language, language_profiles
from bazaar.llm.licenses import NOTICES, notice_sequence, scan_licenses
from bazaar.llm.line_dedup import _can_match, distinct_sets, line_sets, repeated_lines, without_repeated_lines
from bazaar.llm.mixing import mix_sources, mixed_documents
from bazaar.llm.ngram_lm import score_texts
from bazaar.llm.quality import certified_cutoffs, good_documents, judge_quality, log_binomial_tail
from bazaar.llm.sharding import shard_of, shuffle_into_shards
from bazaar.llm.simhash import covering_masks, fingerprint_links, near_duplicates, without_near_duplicates
from tests.llm.rows import documents, sentence

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def spaced(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def plain(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(UPPER))


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark).cache()


@pytest.fixture(scope="module")
def rows(docs):
    return [r.asDict() for r in docs.collect()]


@pytest.fixture(scope="module")
def empty(spark, docs):
    return spark.createDataFrame([], docs.schema)


def order(values):
    return sorted(values, key=repr)


def test_mix_meets_its_targets(docs, rows, empty):
    got = mix_sources(docs).collect()
    assert len(got) == len(rows)
    assert order((r["doc_id"], r["size"]) for r in got) == order((r["doc_id"], len(spaced(r["text"]))) for r in rows)
    size, taken, target = Counter(), Counter(), {}
    for r in got:
        assert 0 <= r["copies"] <= 2
        size[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
        target[r["source"]] = r["target"]
    # The plain way: share by weight, cut at twice the source, share the rest again.
    names = [*sorted(s for s in size if s is not None), None]
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    left, open_, expected = 1.5 * sum(size.values()), set(names), {}
    while True:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * level > 2 * size[s]}
        if not full:
            expected |= {s: weight[s] * level for s in open_}
            break
        expected |= {s: 2.0 * size[s] for s in full}
        left, open_ = left - sum(expected[s] for s in full), open_ - full
    longest = max(r["size"] for r in got)
    for s in names:
        assert target[s] == pytest.approx(expected[s])
        assert abs(taken[s] - expected[s]) <= longest
    assert order(mix_sources(docs).collect()) == order(got)
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert Counter(r["doc_id"] for r in mixed.collect()) == Counter(r["doc_id"] for r in got for _ in range(r["copies"]))
    assert mix_sources(empty).count() == mixed_documents(empty).count() == 0


def test_shards_hold_every_row_once(docs, rows, empty, spark, scratch_dir):
    got = shuffle_into_shards(docs, f"{scratch_dir}/shards-a", shards=4, bucket_bytes=2000).collect()
    again = shuffle_into_shards(docs.repartition(5), f"{scratch_dir}/shards-b", shards=4, bucket_bytes=2000).collect()
    assert order((r["doc_id"], r["text"], r["shard_input"]) for r in got) == order((r["doc_id"], r["text"], r["shard"]) for r in rows)
    slots = defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(4))
    assert {(r["shard"], r["slot"]): r["text"] for r in again} == {(r["shard"], r["slot"]): r["text"] for r in got}
    ids = spark.range(3000).select(shard_of(F.col("id"), 4, 1).alias("a"), shard_of(F.col("id"), 5, 1).alias("b"))
    moved = ids.filter("a <> b").select("b").distinct().collect()
    assert [r["b"] for r in moved] == [4]
    assert shuffle_into_shards(empty, f"{scratch_dir}/shards-c").count() == 0


def brute_fingerprint(text):
    found = [w.translate(UPPER) for w in spaced(text)]
    shingles = [" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values, radius):
    root = {v: v for v in values}

    def top(v):
        while root[v] != v:
            v = root[v]
        return v

    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= radius:
                root[max(top(a), top(b))] = min(top(a), top(b))
    return {v: top(v) for v in values}


def test_near_duplicates_match_all_pairs(docs, rows, empty):
    marks = [brute_fingerprint(r["text"]) for r in rows]
    root = components(set(marks), 2)
    least = {}
    for r, m in zip(rows, marks):
        if r["doc_id"] is not None:
            least[root[m]] = min(r["doc_id"], least.get(root[m], r["doc_id"]))
    got = near_duplicates(docs).collect()
    assert order((r["doc_id"], r["fingerprint"] % 2**64, r["component_id"]) for r in got) == order((r["doc_id"], m, least.get(root[m])) for r, m in zip(rows, marks))
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(set(root.values()))
    assert near_duplicates(empty).count() == without_near_duplicates(empty).count() == 0


def test_covering_masks_hide_any_two_bits():
    masks = covering_masks(2)
    assert all(any(not (m >> i & 1 or m >> j & 1) for m in masks) for i in range(64) for j in range(64))


def test_large_buckets_lose_no_link(spark):
    rng = random.Random(4)
    center = rng.getrandbits(64)
    values = {center ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(0, 5))}) for _ in range(400)}
    signed = [(v - 2**64 if v >= 2**63 else v,) for v in values]
    links = fingerprint_links(spark.createDataFrame(signed, "fingerprint long"), 2).collect()
    root = {v: v for v in values}

    def top(v):
        while root[v] != v:
            v = root[v]
        return v

    for r in links:
        a, b = r["a"] % 2**64, r["b"] % 2**64
        assert (a ^ b).bit_count() <= 2
        root[max(top(a), top(b))] = min(top(a), top(b))
    assert {v: top(v) for v in values} == components(values, 2)


def test_contamination_matches_a_word_by_word_search(spark, docs, rows, empty):
    long_text = next(r["text"] for r in rows if len(spaced(r["text"])) > 100)
    part = plain(long_text)
    items = [(1, " ".join(part[5:40]).upper()), (2, "no such passage in any text at all, of that we are sure"), (3, "same ID"), (4, None), (5, ""), (None, " ".join(part[50:62])), (1, " ".join(part[5:40]).upper())]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows, expected = defaultdict(set), []
    for i, t in items:
        w = plain(t)
        k = min(10, len(w))
        for j in range(len(w) - k + 1 if w else 0):
            windows[tuple(w[j : j + k])].add(i)
    for r in rows:
        w, hit, found = plain(r["text"]), set(), set()
        for k in {len(x) for x in windows}:
            for j in range(len(w) - k + 1):
                if tuple(w[j : j + k]) in windows:
                    hit |= set(range(j, j + k))
                    found |= windows[tuple(w[j : j + k])]
        expected.append((r["doc_id"], len(w), len(hit), sorted(str(i) for i in found if i is not None)))
    got = contamination(docs, benchmark).collect()
    assert order((r["doc_id"], r["n_words"], r["n_hit"], r["items"]) for r in got) == order(expected)
    clean = uncontaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert clean.count() == sum(e[2] == 0 for e in expected) < len(rows)
    assert contamination(empty, benchmark).count() == 0
    assert contamination(docs, benchmark.limit(0)).filter("n_hit = 0").count() == len(rows)


def test_near_matches_with_any_words_replaced(spark):
    # One item of a single window; each made-up document replaces two or three of its words.
    item = [f"w{i}" for i in range(10)]
    places = [(i, j) for i in range(10) for j in range(i + 1, 10)] + [(0, 4, 9), (1, 2, 3)]
    rows = [(n, " ".join("other" if i in gone else w for i, w in enumerate(item))) for n, gone in enumerate(places)]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    got = {r["doc_id"]: r["n_near"] for r in contamination(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()}
    assert got == {n: int(len(gone) == 2) for n, gone in enumerate(places)}
    # A word that no document holds is the rarest.
    few = contamination(spark.createDataFrame(rows[:1], "doc_id long, text string"), benchmark).first()
    assert (few["n_hit"], few["n_near"]) == (0, 1)


def test_quality_measures_match_a_plain_count(spark, docs, rows, empty):
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(50)] + [(None, None, None), (3, 0, 0)], "doc_id long, quality int, toxic int")
    expected = []
    for r in rows:
        w, lines = spaced(r["text"]), [x for x in (r["text"] or "").split("\n") if spaced(x)]
        windows = Counter(tuple(w[j : j + 5]) for j in range(len(w) - 4))
        inside = {j + k for j in range(len(w) - 4) if windows[tuple(w[j : j + 5])] > 1 for k in range(5)}
        failed = len(w) < 10 or 100 * len(inside) > 20 * len(w)
        expected.append((r["doc_id"], len(w), sum(map(len, w)), len(re.findall("[#*$%&|<>]", r["text"] or "")), len(lines) - len(set(lines)), len(inside), failed))
    got = judge_quality(docs, labels).collect()
    fields = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    assert order(tuple(r[f] for f in fields) for r in got) == order(expected)
    assert all(r["kept"] != r["base_failed"] for r in got)  # too few labels to certify a cutoff
    good = good_documents(docs, labels)
    assert good.columns == docs.columns and good.count() == sum(not e[-1] for e in expected)
    assert judge_quality(empty, labels).count() == good_documents(empty, labels.limit(0)).count() == 0


def test_binomial_tail_is_exact(spark):
    cases = [(0, 100), (3, 100), (7, 2000), (40, 5000)]
    got = spark.createDataFrame(cases, "k long, n long").select("k", "n", log_binomial_tail(F.col("k"), F.col("n"), 0.01).alias("p")).collect()
    for r in got:
        exact = sum(math.comb(r["n"], i) * 0.01**i * 0.99 ** (r["n"] - i) for i in range(r["k"] + 1))
        assert r["p"] == pytest.approx(math.log(exact))


def test_cutoffs_need_enough_good_documents(spark):
    # Symbols never occur in good documents; every fifth has many capitals.
    measured = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") < 5900, "en").otherwise("de").alias("stratum"), F.lit(0.0).alias("symbol_share"),
        F.when(F.col("id") % 5 == 0, 0.6).otherwise(0.02).alias("upper_share"), F.lit(0.0).alias("dup_line_share"), F.lit(0.0).alias("repeat_share"),
    )
    labels = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit(True).alias("good"))
    got = {r["stratum"]: r for r in certified_cutoffs(measured, labels, 0.02, 0.05).collect()}
    assert set(got) == {"en"}
    assert (got["en"]["max_symbol_share"], got["en"]["max_upper_share"]) == (0.005, 0.7)


def test_license_phrases_and_notices(spark, docs, rows, empty):
    texts = ["Released under the MIT License. mit license!", "x CC-BY cc by", "This program is free software; you can redistribute it and modify it under\nthe terms of the GNU public license as published by the Free Software Foundation", "apache\nlicense", None, ""]
    got = {r["doc_id"]: r for r in scan_licenses(documents(spark, texts)).collect()}
    assert [(got[i]["n_phrases"], got[i]["first_word"], got[i]["last_word"], got[i]["phrase_labels"]) for i in range(6)] == [
        (2, 3, 5, ["mit"]), (2, 1, 3, ["cc-by"]), (0, None, None, []), (1, 0, 0, ["apache"]), (0, None, None, []), (0, None, None, []),
    ]
    assert got[2]["notice_labels"] == ["gpl"] and 0.8 <= got[2]["score"] < 1 and got[0]["score"] == 1 and got[4]["score"] == 0
    assert order((r["doc_id"], r["n_words"]) for r in scan_licenses(docs).collect()) == order((r["doc_id"], len(plain(r["text"]))) for r in rows)
    assert scan_licenses(empty).count() == 0


def test_related_licenses_and_later_parts(spark):
    commons = "This work is licensed under a Creative Commons {} License."
    gnu = "This program is free software: you can redistribute it and/or modify it under the terms of the {} Public License as published by the Free Software Foundation."
    texts = {
        commons.format("Attribution 4.0 International"): ["cc-by-4.0"],
        commons.format("Attribution-ShareAlike 4.0 International"): ["cc-by-sa-4.0"],
        commons.format("Attribution-NonCommercial-NoDerivatives 4.0 International"): ["cc-by-nc-nd-4.0"],
        commons.format("Attribution-ShareAlike 3.0 Unported"): ["cc-by-sa-3.0"],
        gnu.format("GNU General"): ["gpl"],
        gnu.format("GNU Lesser General"): ["lgpl"],
        gnu.format("GNU Affero General"): ["agpl"],
        'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY': ["mit"],
        "Licensed under CC BY 4.0.": ["cc-by-4.0"],
        "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
        "This file is licensed under the Mozilla Public License, version 2.0.": ["mpl-2.0"],
        "It is licensed under the Eclipse Public License, version 2.0.": ["epl-2.0"],
        "It is licensed under the GNU General Public License, version 2.0.": ["gpl"],
        # Ordinary sentences with words of notices.
        "The 4.0 release was licensed to schools by the ministry under an older plan.": [],
        "They licensed it. " + "Some more words follow here. " * 4 + "Under the bridge lay version 2 of the Apache camp, without a license.": [],
    }
    got = {r["doc_id"]: r["notice_labels"] for r in scan_licenses(documents(spark, list(texts))).collect()}
    assert [got[i] for i in range(len(texts))] == list(texts.values())


def test_notices_are_found_where_a_plain_search_finds_them(spark):
    rng = random.Random(12)
    sequences = {text: notice_sequence(text) for texts in NOTICES.values() for text in texts}
    texts = []
    for text, own in sequences.items():
        for changed in (0, len(own) // 8, len(own) // 3):
            damaged = ["damage" if i in rng.sample(range(len(own)), changed) else w for i, w in enumerate(own)]
            texts.append(" ".join([*sentence(rng, rng.randint(0, 150)).split(), *damaged, *sentence(rng, rng.randint(0, 90)).split()]))

    def holds(words, text):
        own, named = {*sequences[text]}, {*notice_sequence(" ".join(text.split("*")[1::2]))}
        n = len(sequences[text])
        return any(5 * len(own & {*words[i : i + n]}) >= 4 * len(own) and named <= {*words[i : i + n]} for i in range(max(len(words) - n, 0) + 1))

    got = {r["doc_id"]: set(r["notice_labels"]) for r in scan_licenses(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        plain_labels = {label for label, own in NOTICES.items() if any(holds(text.split(), t) for t in own)}
        # Of related licenses only the most specific is named.
        assert bool(got[i]) == bool(plain_labels) and got[i] <= plain_labels, text


def test_repeated_lines_match_all_pairs(docs, rows, empty):
    seen, removed = [], defaultdict(set)
    unique = {(r["doc_id"], r["text"]) for r in rows if r["doc_id"] is not None and r["doc_id"] != 4}
    for doc_id, text in sorted(unique, key=lambda x: x[0]):
        for number, line in enumerate((text or "").split("\n")):
            words = frozenset(spaced(line.lower()))
            if words:
                if any(5 * len(words & s) >= 4 * len(words | s) for s in seen):
                    removed[doc_id].add(number)
                seen.append(words)
    usual = docs.filter("doc_id <> 4")
    got = defaultdict(set)
    for r in repeated_lines(usual).collect():
        got[r["place"]["doc_id"]].add(r["place"]["line"])
    assert got == removed and removed
    cleaned = without_repeated_lines(usual).collect()
    original = {r["doc_id"]: r["text"] for r in rows if r["doc_id"] != 4}
    for r in cleaned:
        text = original[r["doc_id"]]
        assert r["text"] == (None if text is None else "\n".join(x for i, x in enumerate(text.split("\n")) if i not in removed[r["doc_id"]]))
    assert without_repeated_lines(docs).count() == len(rows)
    assert without_repeated_lines(empty).count() == 0


def test_short_lines_match_equal_and_similar_ones(spark):
    lines = ["Read more", "a b c d", "", "read  MORE", "more", "a b c d e", "", "no no no no no no", "no", "a b c", "more"]
    docs = spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")
    got = {r["place"]["line"]: r["earlier"]["line"] for r in repeated_lines(docs).collect()}
    assert got == {3: 0, 5: 1, 8: 7, 10: 4}


def test_long_lines_near_the_threshold_match_their_earliest_partner(spark):
    # Made-up lines of 40 to 90 words, each a copy of one of three texts with up to a fifth of its words replaced.
    rng = random.Random(4)
    bases = [[f"w{b}x{i}" for i in range(n)] for b, n in enumerate((40, 65, 90))]
    lines = []
    for number in range(60):
        words = list(bases[number % 3])
        for at in rng.sample(range(len(words)), rng.randint(0, len(words) // 5)):
            words[at] = f"new{rng.randint(0, 400)}"
        lines.append(words)
    sets = [set(words) for words in lines]
    expected = {}
    for later, mine in enumerate(sets):
        similar = [e for e in range(later) if 5 * len(mine & sets[e]) >= 4 * len(mine | sets[e])]
        if similar:
            expected[later] = similar[0]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(lines)], "doc_id long, text string")
    got = {r["place"]["doc_id"]: r["earlier"]["doc_id"] for r in repeated_lines(docs).collect()}
    assert got == expected
    # Some lines match a later partner only, though an earlier one comes close.
    assert any(e >= 3 for e in expected.values()) and len(expected) < len(lines) - 3


def test_line_deduplication_removes_its_shuffle_files(spark, docs):
    def shuffles():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString(" ")
        return set(re.findall(r"/shuffle_(\d+)_", files))

    docs.count()
    before = shuffles()
    found = repeated_lines(docs)
    # Only the count of words and three counts of rows, all of them small, may leave theirs.
    assert len(shuffles() - before) <= 4
    assert found.count() > 0


def test_variants_of_a_line_make_few_candidates(spark):
    # Made-up lines of 40 words that share 32, so that no two are similar.
    common = " ".join(f"w{i}" for i in range(32))
    texts = [f"{common} " + " ".join(f"x{n}y{i}" for i in range(8)) for n in range(150)]
    lines = line_sets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 1).cache()
    sets = distinct_sets(lines, [0] * (1 << 16), 0.8).cache()
    words = sets.select(F.posexplode("first").alias("at", "word"), "number", "size", "parity", "half")
    a, b = (words.select("word", F.struct("number", "size", "parity", "half", "at").alias(side)) for side in "ab")
    met = a.join(b, "word").filter("a.number < b.number")
    assert met.count() > 5000
    assert met.filter(_can_match("a", "b", 0.8)).count() < 500


def test_scores_match_a_plain_trigram_model(docs, rows, empty):
    training = F.col("doc_id") % 3 != 0
    prior = 20.0
    tokens = [[*[w.translate(UPPER) for w in spaced(r["text"])], "\n"] for r in rows]
    learned = [t for t, r in zip(tokens, rows) if r["doc_id"] is not None and r["doc_id"] % 3 != 0]
    one, two, pair, three, before = Counter(), Counter(), Counter(), Counter(), Counter()
    for t in learned:
        for i, w in enumerate(t):
            v = t[i - 1] if i else "\n"
            one[w] += 1
            before[v] += 1
            two[v, w] += 1
            if i:
                u = t[i - 2] if i > 1 else "\n"
                pair[u, v] += 1
                three[u, v, w] += 1
    n = sum(one.values())

    def p(t, i):
        w, v = t[i], t[i - 1] if i else "\n"
        own = (one[w] + 0.5) / (n + 0.5 * (len(one) + 1))
        if not one[v]:
            return own
        own = (two[v, w] + prior * own) / (one[v] + prior)
        u = (t[i - 2] if i > 1 else "\n") if i else None
        return (three[u, v, w] + prior * own) / (pair[u, v] + prior) if i and pair[u, v] else own

    expected = order((r["doc_id"], len(t), sum(one[w] > 0 for w in t), n) for r, t in zip(rows, tokens))
    got = score_texts(docs, training, prior=prior).collect()
    assert order((r["doc_id"], r["n_tokens"], r["n_known"], r["train_tokens"]) for r in got) == expected
    exact = {(r["doc_id"], len(t)): (sum(math.log10(p(t, i)) for i in range(len(t))), len(t)) for r, t in zip(rows, tokens)}
    for r in got:
        score, length = exact[r["doc_id"], r["n_tokens"]]
        assert r["score"] == pytest.approx(score, abs=2e-4 * length)
    # Many shards, with frequent words spread over them, give the same scores.
    small = score_texts(docs, training, prior=prior, shard_tokens=2000).collect()
    assert order((r["doc_id"], r["n_tokens"], r["n_known"], round(r["score"], 6)) for r in small) == order((r["doc_id"], r["n_tokens"], r["n_known"], round(r["score"], 6)) for r in got)
    assert score_texts(docs, F.lit(False)).filter("n_known = 0").count() == len(rows)
    assert score_texts(empty, training).count() == 0


def test_language_of_held_out_texts(spark, docs, rows, empty):
    rng = random.Random(3)
    # Two made-up languages with their own syllables.
    alphabets = {"aa": "ka lo mi".split(), "bb": "ren tu vel".split()}
    data = [(i, " ".join("".join(rng.choices(alphabets[x], k=3)) for _ in range(rng.randint(3, 50))), x) for i, x in enumerate(["aa", "bb"] * 100)]
    made = spark.createDataFrame(data, "doc_id long, text string, lang string")
    profiles = language_profiles(made.filter("doc_id < 150"))
    got = identify_language(made, profiles).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in got} == {i: x for i, _, x in data}
    odd = identify_language(docs, profiles).collect()
    assert len(odd) == len(rows) and all(0 <= r["score"] <= 1 for r in odd)
    unknown = sum(not any(c.isalpha() for c in r["text"] or "") for r in rows)
    assert sum(r["lang_pred"] == "und" for r in odd) == unknown
    assert identify_language(docs, language_profiles(empty)).filter("lang_pred = 'und'").count() == len(rows)


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var x = "</p>";</script></head><body>
<header>Site name</header><nav><ul><li><a href="/">Home</a><li><a href="/b">B</a></ul></nav><div class="ad">Buy this now, it is very cheap.</div>
{article}<div id="comments"><p>First reader comment, which is quite long as well.</p></div>
<form><p>Your mail</p><input></form><aside>More</aside><footer>&copy; us</footer></body></html>"""


@pytest.mark.parametrize("article", [
    "<article><h1>A  &amp; B</h1><p><b>One two.<br><p>Three <a href='x'>four</a>\n five.</p></article>",
    "<div class='content'><h1>A &#38; B</h1><p>One two.</p><p>Three <i>four</i> five.</p></div>",
    "<main><article><header><h1>A &amp; B</h1></header><section><p>One two.</section><section><p>Three four five.</section></article></main>",
])
def test_main_text_of_a_page(article):
    assert main_text(PAGE.format(article=article)) == "A & B\nOne two.\nThree four five."


def test_main_text_without_marked_articles():
    # Made-up pages whose link lists have no telling tag, role or name.
    links = "<ul>" + "".join(f"<li><a href='/{i}'>Another story {i}</a></li>" for i in range(8)) + "</ul>"
    told = [f"Part {i} tells a long piece of the story in many words, so that its text is dense." for i in range(4)]
    a, b, c, d = (f"<p>{t}</p>" for t in told)
    assert main_text(f"<body><div>{links}<div><h1>Title</h1>{a}{b}</div>{links}</div></body>") == "\n".join(["Title", *told[:2]])
    assert main_text(f"<body><div><h1>Title</h1><div>{a}{b}</div>{links}</div></body>") == "\n".join(["Title", *told[:2]])
    assert main_text(f"<body><div><article>{a}{b}</article>{links}<article>{c}{d}</article></div></body>") == "\n".join(told)


@pytest.mark.parametrize("wrapper", ["form action='p.aspx' id='aspnetForm'", "div class='page has-sidebar'", "div id='post-social-media-trends'", "div role='dialog'"])
def test_wrappers_with_misleading_names(wrapper):
    tag = wrapper.split()[0]
    told = [f"Part {i} tells a long piece of the story in many words, so that its text is dense." for i in range(3)]
    sources = "<p><a href='/1'>The first of the sources</a> and <a href='/2'>the second of the sources</a></p>"
    article = f"<h1>Title</h1><p>{told[0]}</p>{sources}<p>{told[1]}</p><p>{told[2]}</p>"
    rest = "<div class='newsletter'>Subscribe to our letters today</div><div class='comments'><p>A reader wrote this long comment.</p></div><footer>us</footer>"
    expected = "\n".join(["Title", told[0], "The first of the sources and the second of the sources", *told[1:]])
    assert main_text(f"<body><nav><a href='/'>Home</a></nav><{wrapper}><div>{article}</div>{rest}</{tag}></body>") == expected
    assert main_text(f"<body><{wrapper}>{told[0]}</{tag}><footer>{told[1]}</footer></body>") == told[0]


def test_sources_of_a_marked_article_stay():
    links = "<ul><li><a href='/1'>First source of all</a><li><a href='/2'>Second source of all</a></ul>"
    assert main_text(f"<body><article><h1>A</h1><p>Some words of text.</p>{links}</article></body>").endswith("First source of all\nSecond source of all")


def test_unclosed_elements_take_time_in_proportion():
    start = time.process_time()
    assert main_text("<div>x " * 60_000).count("x") == 60_000
    assert time.process_time() - start < 20


def test_odd_pages(spark):
    pages = [(1, "u", None), (2, None, ""), (3, "u", "just text"), (4, "u", "<p>a<p>b"), (5, "u", "</div><<b <!-- x"), (6, "u", "<div>" * 3000 + "deep" + "</div>" * 10)]
    got = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert [got[i] for i in (1, 2, 3, 4, 6)] == ["", "", "just text", "a\nb", "deep"]


def test_pipeline_stages(spark, sample_folder):
    documents = spark.read.parquet(f"{sample_folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, documents, sample_folder)
        assert kept.columns == documents.columns, name
        assert kept.count() > 0
    done = corpus_pipeline.run(spark, sample_folder)
    assert done.columns == [*documents.columns, "shard", "slot"]
    assert done.count() > documents.count() / 2
