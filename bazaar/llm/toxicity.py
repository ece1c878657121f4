"""Toxicity scores from a learned lexicon, its misspellings and the words around them."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.llm.lexicon import TermMatcher
from bazaar.llm.quality import log_binomial_tail
from bazaar.llm.text import stored

# Several marks open quotations in one language and close them in another.
OPENING, CLOSING = '"“„«»「', '"”“»«」'
# Words on each side in which a quotation must open and close.
WINDOW = 12
# What a quoted term, and a misspelled one, count of a plain one.
QUOTED, MISSPELLED = 0.25, 0.5
# Entries a worker holds before it sends or forgets them.
HELD = 500_000


def bare(word: str) -> str:
    """A lower-cased word without the punctuation around it."""
    if word.isalnum():
        return word
    inside = [i for i, c in enumerate(word) if c.isalnum()]
    return word[inside[0] : inside[-1] + 1] if inside else ""


def _opens(word: str) -> bool:
    return word[0] in OPENING and word != "»"


def _closes(word: str) -> bool:
    return word.rstrip(".,;:!?")[-1:] in tuple(CLOSING) and word != "«"


def quoted(words: list[str], at: int) -> bool:
    """Whether a quotation opens at most WINDOW words before a word and closes at most WINDOW words after it."""
    before = next((w for w in reversed(words[max(at - WINDOW, 0) : at]) if _opens(w) or _closes(w)), None)
    after = next((w for w in words[at + 1 : at + 1 + WINDOW] if _opens(w) or _closes(w)), None)
    # A word that both opens and closes is a quotation of its own, unless it is a lone mark.
    opened = _opens(words[at]) or (before is not None and _opens(before) and (len(before) == 1 or not _closes(before)))
    closed = _closes(words[at]) or (after is not None and _closes(after) and (len(after) == 1 or not _opens(after)))
    return opened and closed


@dataclass
class ToxicityModel:
    """A lexicon and how often its terms stand in toxic and in other texts.

    terms: words that mark toxic texts; ordinary: words close to a term that
    other texts use, so they aren't misspellings; share: part of the texts that
    is toxic; surplus: terms in a toxic text; noise: terms in a word of other
    texts. All come from a bounded sample of labelled texts.
    """

    terms: list[str] = field(default_factory=list)
    ordinary: set[str] = field(default_factory=set)
    share: float = 0.01
    surplus: float = 1.0
    noise: float = 1e-6

    def strength(self) -> Callable[[str | None], tuple[int, float]]:
        """A function giving a whole text's number of words and the sum of its terms' window scores."""
        matcher = TermMatcher(self.terms)
        ordinary = self.ordinary

        class Values(dict):
            def __missing__(self, word: str) -> float:
                if len(self) >= HELD:
                    self.clear()
                plain = bare(word)
                found = None if plain in ordinary else matcher.find(plain)
                value = self[word] = 0.0 if found is None else MISSPELLED if found[1] else 1.0
                return value

        values = Values()

        def measure(text: str | None) -> tuple[int, float]:
            words = (text or "").lower().split()
            found = [(i, value) for i, value in enumerate(map(values.__getitem__, words)) if value]
            return len(words), sum(value * (QUOTED if quoted(words, i) else 1.0) for i, value in found)

        return measure

    def score(self, words: int, strength: float) -> float:
        """The chance that a text is toxic, as terms arrive at random (Poisson) at the rates of either kind of text."""
        odds = math.log(self.share / (1 - self.share)) + strength * math.log1p(self.surplus / (self.noise * max(words, 1))) - self.surplus
        return 1 / (1 + math.exp(-max(min(odds, 500.0), -500.0)))


def _counts(sample: DataFrame, names: list[str], entries: Callable[[str], Iterable[tuple[str, ...]]]) -> DataFrame:
    """For each entry that `entries` finds in a text: how many toxic and how many clean texts hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {True: Counter(), False: Counter()}

        def sums() -> pa.RecordBatch:
            keys = [*(found[True].keys() | found[False].keys())]
            columns = [pa.array(c, pa.string()) for c in (zip(*keys) if keys else [[] for _ in names])]
            both = [pa.array([found[toxic][k] for k in keys], pa.int64()) for toxic in (True, False)]
            return pa.RecordBatch.from_arrays([*columns, *both], names=[*names, "toxic", "clean"])

        for b in batches:
            for text, toxic in zip(b.column("text"), b.column("toxic")):
                found[toxic.as_py()].update(set(entries(text.as_py() or "")))
                if len(found[True]) + len(found[False]) > HELD:
                    yield sums()
                    found = {True: Counter(), False: Counter()}
        yield sums()

    parts = sample.mapInArrow(count, ", ".join(f"{n} string" for n in names) + ", toxic bigint, clean bigint")
    return parts.groupBy(*names).agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _marks_toxic(share: float, tried: int, least_share: float, risk: float) -> Column:
    """Whether nearly all texts of a word are toxic, and chance can't explain that for any of the words tried."""
    texts = F.col("toxic") + F.col("clean")
    chance = log_binomial_tail(F.col("clean"), texts, 1 - share)
    return F.when(F.col("toxic") >= least_share * texts, chance <= math.log(risk / tried)).otherwise(False)


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", most_labelled: int = 50_000,
    least_share: float = 0.8, risk: float = 0.05, seed: int = 11,
) -> ToxicityModel:
    """Learn a lexicon from documents whose labels (doc_id, toxic) are known.

    Uses a sample of about most_labelled labels, picked by hash. A word becomes
    a term if at least least_share of its texts are toxic and an exact binomial
    test, corrected for the number of words, rules out chance. Texts in which
    the word stands between the same neighbours count once, so copied passages
    prove nothing. Null ids and labels are passed over; an id is toxic if any
    of its labels says so. Without toxic or without clean texts the lexicon
    is empty, and every text gets the same score.
    """
    known = labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max(F.col("toxic") > 0).alias("toxic"))
    kept = min(1.0, most_labelled / max(known.count(), 1))
    picked = known.filter(F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 20)) < F.lit(int(kept * (1 << 20))))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    sample = stored(texts.join(F.broadcast(picked), "doc_id").select("text", "toxic"), "toxicity-sample")

    words = stored(_counts(sample, ["word"], lambda text: ((bare(w),) for w in set(text.lower().split()))).filter("word <> ''"), "toxicity-words")
    total = words.agg(F.count("*").alias("words"), F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).first()
    if not total["toxic"] or not total["clean"]:
        return ToxicityModel()
    marks = _marks_toxic(total["toxic"] / (total["toxic"] + total["clean"]), total["words"], least_share, risk)
    likely = {r["word"] for r in words.filter(marks).select("word").collect()}

    def places(text: str) -> Iterator[tuple[str, str]]:
        found = ["", *map(bare, text.lower().split()), ""]
        return ((w, f"{found[i]} {found[i + 2]}") for i, w in enumerate(found[1:-1]) if w in likely)

    apart = _counts(sample, ["word", "place"], places).groupBy("word").agg(F.count_if(F.col("toxic") > 0).alias("toxic"), F.count_if(F.col("clean") > 0).alias("clean"))
    terms = sorted(r["word"] for r in apart.filter(marks).select("word").collect())

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = TermMatcher(terms)
        for b in batches:
            yield b.filter(pa.array([(matcher.find(w.as_py()) or ("", 0))[1] > 0 for w in b.column("word")], pa.bool_()))

    used = words.filter((F.col("clean") > 0) & (F.col("toxic") < least_share * (F.col("toxic") + F.col("clean")))).select("word")
    ordinary = {r["word"] for r in used.mapInArrow(near, "word string").collect()}
    return _with_rates(ToxicityModel(terms, ordinary), sample)


def _with_rates(model: ToxicityModel, sample: DataFrame) -> ToxicityModel:
    """The model with the rates of its terms in the toxic and the clean texts of the sample."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = model.strength()
        for b in batches:
            words, strength = zip(*(measure(t.as_py()) for t in b.column("text"))) if b.num_rows else ((), ())
            yield pa.RecordBatch.from_arrays([b.column("toxic"), pa.array(words, pa.int64()), pa.array(strength, pa.float64())], names=["toxic", "words", "strength"])

    sums = sample.mapInArrow(measured, "toxic boolean, words bigint, strength double").groupBy("toxic").agg(
        F.count("*").alias("texts"), F.sum("words").alias("words"), F.sum("strength").alias("strength")
    )
    toxic, clean = (next(r for r in sums.collect() if r["toxic"] == kind) for kind in (True, False))
    noise = (clean["strength"] + 0.5) / (clean["words"] + 1)
    surplus = max((toxic["strength"] - noise * toxic["words"]) / toxic["texts"], 0.1)
    return ToxicityModel(model.terms, model.ordinary, toxic["texts"] / (toxic["texts"] + clean["texts"]), surplus, noise)


def score_toxicity(docs: DataFrame, model: ToxicityModel, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How likely each whole text is toxic: one row per input row with doc_id and score (0 to 1).

    Words are compared in lower case without the punctuation around them.
    Misspelled terms and terms within a quotation count less. Null and
    empty texts get the score of a text without any term.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = model.strength()
        for b in batches:
            scores = [model.score(*measure(t.as_py())) for t in b.column("text")]
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(scored, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")
