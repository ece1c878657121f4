"""The registered corpus jobs: columns, types, folds and digests over small tables."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from bazaar.llm import queries
from bazaar.llm.mixing import mixed_documents
from tests.llm.rows import documents

COLUMNS = {
    "language_model_scores": "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double",
    "source_mix": "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    "quality_verdicts": "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean",
    "page_texts": "page_id bigint, url string, text string, n_chars bigint",
    "license_mentions": "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double",
    "benchmark_contamination": "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean",
    "near_duplicate_groups": "doc_id bigint, fingerprint string, component_id bigint",
    "document_languages": "doc_id bigint, held_out boolean, lang_pred string, score double",
    "training_shards": "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int",
}


@pytest.fixture(scope="module")
def results(spark, sample_folder):
    found = {}

    def result(name: str) -> list[dict]:
        if name not in found:
            df = getattr(queries, name)(spark, sample_folder)
            kinds = {f.name: f.dataType.simpleString() for f in df.schema}
            assert ", ".join(f"{c} {kinds[c]}" for c in (part.split()[0] for part in COLUMNS[name].split(", "))) == COLUMNS[name]
            found[name] = [r.asDict() for r in df.collect()]
        return found[name]

    return result


@pytest.fixture(scope="module")
def texts(spark, sample_folder) -> dict:
    return {r["doc_id"]: r for r in spark.read.parquet(f"{sample_folder}/documents.parquet").collect()}


def spaced(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


@pytest.mark.parametrize("name", [n for n in COLUMNS if n != "page_texts"])
def test_one_row_for_each_document(results, texts, name):
    assert Counter(r["doc_id"] for r in results(name)) == Counter(list(texts))


def test_folds(results, texts):
    for name, folds, held in (("language_model_scores", 5, 1), ("document_languages", 4, 2)):
        assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % folds == held) for r in results(name))


def test_base_scores_equal_a_plain_unigram_model(results, texts):
    upper = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = {i: [*spaced((r["text"] or "").translate(upper)), None] for i, r in texts.items()}
    counts = Counter(t for i, own in tokens.items() if zlib.crc32(str(i).encode()) % 5 != 1 for t in own)
    total = counts.total()
    for r in results("language_model_scores"):
        own = tokens[r["doc_id"]]
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in own)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(t in counts for t in own), total)
        assert r["base_score"] == pytest.approx(base, rel=1e-9) and r["score"] < 0


def test_digests(results, texts):
    assert all(re.fullmatch("[0-9a-f]{16}", r["fingerprint"]) and r["component_id"] <= r["doc_id"] for r in results("near_duplicate_groups"))
    none = hashlib.sha256(b"").hexdigest()
    found = results("benchmark_contamination")
    assert all((r["items_sha256"] == none) == (r["n_items"] == 0) and r["contaminated"] == (r["n_hit"] > 0) for r in found)
    slots = Counter()
    for r in results("training_shards"):
        data = (texts[r["doc_id"]]["text"] or "").encode()
        assert (r["size"], r["text_crc32"], r["law"]) == (len(data) + 1, zlib.crc32(data), "key")
        assert r["grown_shard"] in (r["shard"], 16)
        slots[r["shard"]] += 1
    assert {(r["shard"], r["slot"]) for r in results("training_shards")} == {(s, i) for s, n in slots.items() for i in range(n)}


def test_mix_takes_what_the_sizes_allow(results):
    taken, target = Counter(), {}
    for r in results("source_mix"):
        assert r["taken"] <= 2 * r["size"]
        taken[r["source_size"], r["target"]] += r["taken"]
        target[r["source_size"], r["target"]] = max(target.get((r["source_size"], r["target"]), 0), r["size"])
    assert all(abs(taken[k] - k[1]) <= target[k] for k in taken)


def test_texts_of_pages(results):
    assert all(r["n_chars"] == len(r["text"]) for r in results("page_texts"))


def test_documents_without_words_are_not_repeated_too_often(spark):
    docs = documents(spark, [None, "", "one two three"] * 12).withColumn("source", F.lit("only"))
    copies = mixed_documents(docs, total_share=2.0).groupBy("doc_id").count()
    assert {r["count"] for r in copies.collect()} == {2}
