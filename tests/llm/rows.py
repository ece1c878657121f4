"""Small documents made up for the tests, odd ones included."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ka lo mi ren tu sha vel dor pi nax".split()
DOCUMENTS = "doc_id long, text string, lang string, source string, shard string, words int, k1 string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n))


def texts(seed: int = 1) -> list[str | None]:
    """Plain, copied, edited, repeated, very long, blank and missing texts."""
    rng = random.Random(seed)
    plain = [sentence(rng, rng.randint(3, 120)) + "\n" + sentence(rng, rng.randint(1, 60)) for _ in range(60)]
    line = sentence(rng, 30)
    edited = line.rsplit(" ", 1)[0] + " Other"
    repeated = " ".join([sentence(rng, 6)] * 8)
    odd = [None, "", "  \t\n", "A", "b b b b b b b b b b b b", "É é x y z \U0001f600", "\x00 nul # $ %", sentence(rng, 12_000)]
    return [*plain, *plain[:15], line, line, f"{edited}\n{line}", repeated, repeated, *odd, *odd]


def documents(spark: SparkSession, rows: list[str | None] | None = None) -> DataFrame:
    """One row per text; extra columns bear names that the operators use themselves."""
    found = texts() if rows is None else rows
    data = [(i, t, [None, "en", "de"][i % 3], [None, "s1", "s2", "s10"][i % 4], "x", i, None) for i, t in enumerate(found)]
    if rows is None:
        data += [data[3], data[3], (None, None, None, None, None, None, None), (None, "lone text of no id", None, None, None, None, None), (4, "same id, other text", None, "s1", None, 1, "k")]
    return spark.createDataFrame(data, DOCUMENTS)
