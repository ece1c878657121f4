"""Importance resampling and its radix sort against plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from bazaar.llm.queries import target_sample
from bazaar.llm.radix_sort import with_places
from bazaar.llm.resampling import resample
from tests.llm.rows import documents, sentence

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def features(text: str | None, longest: int) -> list[int]:
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(UPPER))
    runs = [" ".join(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]
    return [zlib.crc32(r.encode()) % 10_000 for r in runs]


def plain_sample(docs: list[tuple], target: list[str | None], longest: int = 1) -> Counter:
    """Rows (id, n_features, weight, score, rank) of the whole draw."""
    s, t = Counter(), Counter()
    for _, text in docs:
        s.update(features(text, longest))
    for text in target:
        t.update(features(text, longest))
    S, T = s.total(), t.total()
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (S + 10_000) / ((s[b] + 1) * (T + 10_000)))) for b in s}
    out, fit = [], []
    for key, text in docs:
        own = features(text, longest)
        weight = sum(gain[b] for b in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"2024:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append((key, len(own), weight, score))
        if len(features(text, 1)) >= 20:
            fit.append((-score, -1 if key is None else key, len(out) - 1))
    ranks = {at: i for i, (*_, at) in enumerate(sorted(fit)[: len(fit) * 10 // 100], 1)}
    return Counter((*row, ranks.get(i)) for i, row in enumerate(out))


@pytest.mark.parametrize("longest", [1, 2])
def test_draw_equals_a_plain_one(spark, longest):
    rng = random.Random(5)
    docs = documents(spark, [*(sentence(rng, rng.randint(1, 90)) for _ in range(300)), None, "", "É é ß A-b 'c", "x " * 30_000])
    target = documents(spark, [sentence(rng, 50) for _ in range(9)] + [None])
    got = resample(docs, target, longest=longest).select("doc_id", "n_features", "weight", "score", "rank").collect()
    assert Counter(map(tuple, got)) == plain_sample([(r["doc_id"], r["text"]) for r in docs.collect()], [r["text"] for r in target.collect()], longest)


def test_odd_rows_and_empty_tables(spark):
    docs = documents(spark)
    got = resample(docs, docs.limit(0), percent=50).collect()
    assert len(got) == docs.count()
    drawn = sorted(r["rank"] for r in got if r["rank"])
    assert drawn == list(range(1, sum(r["n_words"] >= 20 for r in got) // 2 + 1))
    assert resample(docs.limit(0), docs).collect() == []


@pytest.mark.parametrize("span", [1, 3, 1 << 40])
def test_places_follow_the_keys(spark, span):
    rng = random.Random(span)
    keys = [(rng.choice([-1, 1]) * rng.randrange(span), rng.randrange(-5000, 5000)) for _ in range(9000)]
    keys += [(-(1 << 63), 1), ((1 << 63) - 1, 0)] if span > 3 else []
    placed = with_places(spark.createDataFrame(keys, "a long, b long").repartition(5), ["a", "b"]).collect()
    assert [(r["a"], r["b"]) for r in sorted(placed, key=lambda r: r["place"])] == sorted(keys)
    assert sorted(r["place"] for r in placed) == list(range(len(keys)))


def test_query_covers_all_documents(spark, sample_folder):
    got = target_sample(spark, sample_folder)
    assert [(f.name, f.dataType.simpleString()) for f in got.schema] == [(c, "bigint") for c in ("doc_id", "n_features", "weight", "score", "rank")]
    docs = [tuple(r) for r in spark.read.parquet(f"{sample_folder}/documents.parquet").select("doc_id", "text").collect()]
    target = [r["text"] for r in spark.read.parquet(f"{sample_folder}/benchmark.parquet").collect()]
    assert Counter(map(tuple, got.collect())) == plain_sample(docs, target)
