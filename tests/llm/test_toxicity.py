"""The term matcher against plain edit distances; learned toxicity scores on made-up texts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from bazaar.llm.lexicon import TermMatcher, edits_allowed
from bazaar.llm.queries import document_toxicity
from bazaar.llm.toxicity import ToxicityModel, learn_toxicity, quoted, score_toxicity
from tests.llm.rows import documents, sentence

# Made-up insults; they mark the toxic texts of these tests.
INSULTS = ["grobbel", "snarfling", "vumpterhagen", "zork"]


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_matcher_finds_what_edit_distances_find():
    rng = random.Random(3)
    terms = {"".join(rng.choices("abc", k=rng.randint(1, 12))) for _ in range(60)} | {"é" * 6}
    matcher = TermMatcher(terms)
    words = ["".join(rng.choices("abcd", k=rng.randint(0, 13))) for _ in range(3000)] + [*terms, "éééé", "ééééé"]
    for word in words:
        near = [(distance(word, t), t) for t in terms if distance(word, t) <= edits_allowed(t)]
        assert matcher.find(word) == (min(near)[::-1] if near else None), word
    assert TermMatcher([]).find("word") is None


def test_quotations():
    def at(text: str) -> bool:
        words = text.split()
        return quoted(words, next(i for i, w in enumerate(words) if "zork" in w))

    assert at('they wrote "you are a zork and worse" yesterday')
    assert at('a "zork", they said') and at("sagte „du zork“ laut") and at("il a dit « espèce de zork » hier")
    assert not at('you zork "quoted later" on') and not at('"quoted before" you zork')
    assert not at('"opened, never closed zork') and not at("zork") and not at('you zork" alone')


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(8)
    rows = []
    for i in range(600):
        words = sentence(rng, rng.randint(5, 80)).split()
        toxic = i % 6 == 0
        for _ in range(3 * toxic):
            words.insert(rng.randint(0, len(words)), rng.choice(INSULTS))
        rows.append((i, " ".join(words), int(toxic)))
    # One passage with a harmless rare word, copied into many toxic texts, proves nothing.
    rows += [(600 + i, f"mi {INSULTS[i % 4]} tu the rare quibblet word {INSULTS[i % 4]} lo", 1) for i in range(40)]
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


@pytest.fixture(scope="module")
def model(labelled):
    return learn_toxicity(labelled.select("doc_id", "text"), labelled.select("doc_id", "toxic"))


def scores(spark, model, texts):
    docs = documents(spark, texts)
    return [r["score"] for r in score_toxicity(docs, model).orderBy("doc_id").collect()]


def test_learns_the_lexicon(model):
    assert model.terms == sorted(INSULTS)


def test_scores_tell_abuse_from_quotation_and_plain_text(spark, model):
    plain, direct, loud, misspelled, quotation, none, empty = scores(
        spark, model, ["ka lo mi ren tu", "you snarfling ka lo", "YOU SNARFLING!! KA", "you snarflimg gro8bel ka", 'they wrote "a snarfling" ka lo', None, ""]
    )
    assert min(direct, loud, misspelled) >= 0.3 > max(quotation, plain, none, empty)
    assert quotation > plain == none == empty


def test_held_out_texts(spark, labelled):
    train = labelled.filter("doc_id % 4 <> 2")
    model = learn_toxicity(train.select("doc_id", "text"), labelled.select("doc_id", "toxic"))
    rest = score_toxicity(labelled.filter("doc_id % 4 = 2"), model).join(labelled, "doc_id")
    assert rest.filter((F.col("score") >= 0.3) != (F.col("toxic") == 1)).count() == 0


def test_odd_rows_and_missing_labels(spark, labelled, model):
    docs = documents(spark)
    got = score_toxicity(docs, model).collect()
    assert len(got) == docs.count() and all(0 <= r["score"] <= 1 for r in got)
    none = labelled.select("doc_id", "toxic").limit(0)
    assert learn_toxicity(docs, none) == learn_toxicity(docs.limit(0), labelled.select("doc_id", "toxic")) == ToxicityModel()
    odd = spark.createDataFrame([(None, 1), (1, None), (2, 1), (2, 1), (3, 0)], "doc_id long, toxic int")
    assert learn_toxicity(docs, odd).terms == []


def test_query_scores_all_documents(spark, sample_folder):
    got = document_toxicity(spark, sample_folder)
    assert [(f.name, f.dataType.simpleString()) for f in got.schema] == [("doc_id", "bigint"), ("held_out", "boolean"), ("score", "double"), ("predicted", "int")]
    assert got.count() == spark.read.parquet(f"{sample_folder}/documents.parquet").count()
    assert got.filter((F.col("predicted") == 1) != (F.col("score") >= 0.3)).count() == 0
