"""Quality rules whose cutoffs are certified on labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.llm.text import row_key, stored, without_rows, words

# Each measured share with the cutoffs tried for it, from strict to lenient.
# A document is rejected if a share is above its certified cutoff.
CUTOFFS = {
    "symbol_share": (0.005, 0.01, 0.02, 0.05, 0.1, 0.2, 0.4),
    "upper_share": (0.1, 0.2, 0.3, 0.5, 0.7, 0.9),
    "dup_line_share": (0.1, 0.2, 0.3, 0.5, 0.7),
    "repeat_share": (0.02, 0.05, 0.1, 0.15, 0.2),
}
REPEATED_WORDS = 5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang") -> DataFrame:
    """Counts and shares of every whole text: one row per input row.

    n_repeat_words are the words inside five-word windows that the text has
    twice or more. Windows are sorted by hash together with their starts, so
    equal ones become neighbours; a text of n words takes n log n steps, and
    one without a repeated window stops at the distinct count.
    """
    k1, k2 = row_key(F.col(id_col), F.col(text_col))
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    texts = docs.select(
        F.col(id_col).alias("doc_id"), k1.alias("k1"), k2.alias("k2"), F.col(stratum_col).cast("string").alias("stratum"),
        words(text).alias("words"), lines.alias("lines"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).alias("n_symbols"), F.regexp_count(text, F.lit("[A-Z]")).alias("n_upper"),
    )
    counted = texts.select(
        "doc_id", "k1", "k2", "stratum", "n_symbols", "n_upper",
        F.size("words").alias("n_words"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    # The window that starts at a word: its hash and those of the next four.
    ahead = [F.slice("hashes", i + 1, F.greatest(F.col("n_words") - (REPEATED_WORDS - 1), F.lit(0))) for i in range(REPEATED_WORDS)]
    windows = counted.withColumn("windows", F.transform(F.arrays_zip(*[a.alias(f"w{i}") for i, a in enumerate(ahead)]), lambda w: F.xxhash64(w))).drop("hashes")
    repeated = F.size("windows") > F.size(F.array_distinct("windows"))
    none = F.array().cast("array<struct<h:bigint,i:int>>")
    by_hash = windows.withColumn(
        "pairs", F.when(repeated, F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).otherwise(none)
    ).drop("windows")
    neighbours = F.arrays_zip(
        F.col("pairs").alias("at"),
        F.concat(F.array(F.lit(None).cast("struct<h:bigint,i:int>")), F.col("pairs")).alias("before"),
        F.slice("pairs", 2, F.greatest(F.size("pairs"), F.lit(1))).alias("after"),
    )
    twice = F.filter(neighbours, lambda x: x["at"]["h"].eqNullSafe(x["before"]["h"]) | x["at"]["h"].eqNullSafe(x["after"]["h"]))
    starts = F.sort_array(F.transform(F.filter(twice, lambda x: x["at"].isNotNull()), lambda x: x["at"]["i"]))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda s, i: F.struct((i + REPEATED_WORDS).alias("end"), (s["n"] + i + REPEATED_WORDS - F.greatest(i, s["end"])).alias("n")),
        lambda s: s["n"],
    )
    found = by_hash.withColumn("n_repeat_words", F.when(F.size("pairs") > 0, covered).otherwise(F.lit(0)))

    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole)), F.lit(0.0))

    return found.select(
        "doc_id", "k1", "k2", "stratum", *[F.col(c).cast("long").alias(c) for c in MEASURES],
        share("n_symbols", "word_chars").alias("symbol_share"),
        share("n_upper", "word_chars").alias("upper_share"),
        share("n_dup_lines", "n_lines").alias("dup_line_share"),
        share("n_repeat_words", "n_words").alias("repeat_share"),
    )


def log_binomial_tail(k: Column, n: Column, p: float) -> Column:
    """Natural logarithm of the chance of at most k successes in n tries, exactly summed."""
    odds = F.log(F.lit(p / (1 - p)))
    first = n * F.log(F.lit(1 - p))

    def add(state: Column, i: Column) -> Column:
        term = state["term"] + F.log((n - i + 1) / i) + odds
        high, low = F.greatest(state["total"], term), F.least(state["total"], term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))

    tries = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))
    return F.aggregate(tries, F.struct(first.alias("term"), first.alias("total")), add, lambda s: s["total"])


def certified_cutoffs(measured: DataFrame, labels: DataFrame, false_rejects: float, risk: float) -> DataFrame:
    """The strictest certified cutoff of each rule in each stratum: stratum and one column per rule.

    measured holds the documents that the fixed rules keep, labels their
    doc_id and `good`. A cutoff is certified if the exact binomial test rules
    out that its rule rejects more than its part of false_rejects of the
    stratum's good documents. The risk is divided by the number of cutoffs
    tried in all strata (Bonferroni), so all certificates hold together with
    probability 1 - risk. A stratum with too few labels certifies nothing, and
    its cutoffs are null.
    """
    good = measured.join(labels.filter("good").select(F.col("doc_id").alias("label_id")), F.col("doc_id") == F.col("label_id"), "left_semi")
    tried = [(rule, c) for rule, cutoffs in CUTOFFS.items() for c in cutoffs]
    rejects = [F.sum((F.col(rule) > c).cast("long")).alias(f"r{i}") for i, (rule, c) in enumerate(tried)]
    counts = good.groupBy("stratum").agg(F.count("*").alias("n"), *rejects)
    tests = F.count("*").over(Window.partitionBy()) * len(tried)
    each = F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(c).alias("cutoff"), F.col(f"r{i}").alias("k")) for i, (rule, c) in enumerate(tried)]))
    rows = counts.withColumn("tests", tests).select("stratum", "n", "tests", each.alias("t")).select("stratum", "n", "tests", "t.*")
    part = false_rejects / len(CUTOFFS)
    # Beyond the expected number the tail is about a half or more, so no sum is needed.
    possible = rows.filter(F.col("k") <= F.col("n") * part)
    passed = possible.filter(log_binomial_tail(F.col("k"), F.col("n"), part) <= F.log(F.lit(risk) / F.col("tests")))
    return passed.groupBy("stratum").agg(*[F.min(F.when(F.col("rule") == rule, F.col("cutoff"))).alias(f"max_{rule}") for rule in CUTOFFS])


def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    stratum_col: str = "lang",
    false_rejects: float = 0.02,
    risk: float = 0.05,
) -> DataFrame:
    """Measures and verdict of every document: one row per input row.

    labels has doc_id and quality (1 good, 0 bad); a document labelled more
    than once is good only if all its labels are, and null labels are passed
    over. Fixed rules reject texts under 10 words or with over a fifth of
    their words in repeated windows. The others are judged by cutoffs that
    wrongly reject at most false_rejects of the good documents of each
    stratum. Null and empty texts have no words; a null stratum is one of its
    own.
    """
    measured = measure(docs, id_col, text_col, stratum_col)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    seen = stored(measured.withColumn("base_failed", failed), "quality-measures")
    good = labels.groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    cutoffs = certified_cutoffs(seen.filter("not base_failed"), good, false_rejects, risk).withColumnRenamed("stratum", "cut_stratum")
    above = [F.coalesce(F.col(rule) > F.col(f"max_{rule}"), F.lit(False)) for rule in CUTOFFS]
    rejected = F.col("base_failed")
    for a in above:
        rejected = rejected | a
    judged = seen.join(cutoffs, F.col("stratum").eqNullSafe(F.col("cut_stratum")), "left")
    return judged.select(*seen.columns, *[f"max_{rule}" for rule in CUTOFFS], (~rejected).alias("kept"))


def good_documents(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **rules) -> DataFrame:
    """The documents that the quality rules keep; columns unchanged."""
    judged = judge_quality(docs, labels, id_col=id_col, text_col=text_col, **rules)
    return without_rows(docs, judged.filter("not kept"), id_col, text_col)
