"""Removing lines that repeat an earlier line, exactly or nearly, by an exact set-similarity join."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.llm.text import broadcast_if_small, row_key, stored_alone, words

# Words are counted in 2**16 hash buckets; the counts order words by rarity.
BUCKET_BITS = 16
# A word's key is its rarity level in the upper 8 bits and its hash in the others.
HASH_BITS = 56
# Longer sets get a second parity: the bits of one fill up.
LONG_SET = 24
# Groups are joined in so many parts, one after another: all at once take several times the disk.
WORD_PARTS = 4
# Lets Parquet keep word hashes as numbers in a dictionary, a third of their size.
WORD_DICTIONARY = {"parquet.dictionary.page.size": 16 << 20}


def line_sets(docs: DataFrame, least_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The word sets of lines with at least least_words distinct words: place, set (a hash), tokens (word hashes).

    A place is (no_id, doc_id, k1, k2, line).
    """
    k1, k2 = row_key(F.col(id_col), F.col(text_col))
    lines = docs.select(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("doc_id"), k1.alias("k1"), k2.alias("k2"), F.posexplode(F.split(text_col, "\n")).alias("line", "text"))
    tokens = F.sort_array(F.array_distinct(F.transform(words(F.lower("text")), lambda w: F.xxhash64(w))))
    # Short lines go while exploding: a filter would be moved below and compute the tokens twice.
    long_enough = F.explode(F.filter(F.array(tokens), lambda t: F.size(t) >= least_words)).alias("tokens")
    return lines.select(F.struct("no_id", "doc_id", "k1", "k2", "line").alias("place"), long_enough).select("place", F.xxhash64("tokens").alias("set"), "tokens")


def word_rarity(lines: DataFrame) -> list[int]:
    """The rarity level of each hash bucket: four times the binary logarithm of its count of words.

    The list always has 2**16 numbers, whatever the size of the vocabulary.
    Any fixed order of words gives the same matches. This one puts rare words
    first, so that few lines share them.
    """
    counts = lines.select(F.explode("tokens").alias("token")).groupBy(_bucket(F.col("token")).alias("bucket")).count().collect()
    level = {r["bucket"]: int(4 * math.log2(r["count"] + 1)) for r in counts}
    return [min(level.get(b, 0), 127) for b in range(1 << BUCKET_BITS)]


def _bucket(token: Column) -> Column:
    return F.shiftrightunsigned(token, 64 - BUCKET_BITS).cast("int")


def _rare_first(tokens: Column, rarity: list[int]) -> Column:
    """Word hashes with the rarity level in their upper bits, in order."""
    levels = F.split(F.lit(",".join(map(str, rarity))), ",").cast("array<bigint>")
    return F.sort_array(F.transform(tokens, lambda t: F.shiftleft(F.get(levels, _bucket(t)), HASH_BITS).bitwiseOR(t.bitwiseAND(F.lit((1 << HASH_BITS) - 1)))))


def _short(token: Column) -> Column:
    """Half of a token's bits. Words that share them only bring up more pairs to compare."""
    return (token.bitwiseAND(0xFFFFFFFF) - (1 << 31)).cast("int")


def _needed(a: Column, b: Column, similarity: float) -> Column:
    """The fewest shared words with which sets of sizes a and b reach the similarity."""
    return F.ceil((a + b) * (similarity / (1 + similarity)) - 1e-9)


def _parity(tokens: Column) -> Column:
    """64 bits, each set if an odd number of the set's words falls on it.

    The bits in which two sets differ are no more than the words that only one
    of them has.
    """
    return F.aggregate(tokens, F.lit(0).cast("long"), lambda bits, t: bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), t.bitwiseAND(63).cast("int"))))


def distinct_sets(lines: DataFrame, rarity: list[int], similarity: float) -> DataFrame:
    """One row per distinct set of words, numbered in the order of their earliest places.

    Columns: set, number, place (the earliest), n (lines with the set), size,
    parity, half (the parity of half the words, for long sets) and first, the
    rarest words. first is empty for sets that are similar to equal ones only.
    """
    size = F.size("tokens")
    half = F.when(size > LONG_SET, _parity(F.filter("tokens", lambda t: t.bitwiseAND(64) != 0))).otherwise(F.lit(0).cast("long"))
    # Similar sets share one of these: so few words can be missing.
    length = size - F.ceil(size * similarity - 1e-9) + 1
    comparable = size >= similarity / (1 - similarity) - 1e-9 if similarity < 1 else F.lit(False)
    first = F.slice(_rare_first(F.col("tokens"), rarity), 1, F.when(comparable, length).otherwise(0).cast("int"))
    line = F.struct("place", size.alias("size"), _parity(F.col("tokens")).alias("parity"), half.alias("half"), F.transform(first, _short).alias("first"))
    return (
        lines.groupBy("set").agg(F.min(line).alias("line"), F.count("*").alias("n"))
        .select("set", "n", "line.*").orderBy("place").withColumn("number", F.monotonically_increasing_id())
    )


def _can_match(a: str, b: str, similarity: float) -> Column:
    """Whether two sets may be similar whose first common word, in order of rarity, is this one.

    a and b are structs of number, size, parity, half and at, the place of the
    word among the rarest. Sets that share a rarer word too may be refused
    here: that word brings them together as well.
    """
    a_size, b_size, a_at, b_at = (F.col(f"{side}.{c}") for c in ("size", "at") for side in (a, b))
    needed = _needed(a_size, b_size, similarity)
    whole, half = (F.col(f"{a}.{c}").bitwiseXOR(F.col(f"{b}.{c}")) for c in ("parity", "half"))
    # Only if both sets are long do both have the second parity.
    apart = F.when(F.least(a_size, b_size) > LONG_SET, F.bit_count(half) + F.bit_count(whole.bitwiseXOR(half))).otherwise(F.bit_count(whole))
    # All common words follow from this one on.
    return (F.least(a_size - a_at, b_size - b_at) >= needed) & (apart <= a_size + b_size - 2 * needed)


def _verified(pairs: DataFrame, sets: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """Of the pairs (number, match) of sets, each number's first match that is similar by all words."""
    paired = stored_alone(pairs.select(F.explode(F.array("number", "match")).alias("number")).distinct().join(sets.select("number", "set"), "number"), "paired-lines")
    few = broadcast_if_small(paired, paired.count())
    words_of = stored_alone(lines.select("set", "tokens").join(few, "set").dropDuplicates(["set"]).select("number", "tokens"), "paired-words", WORD_DICTIONARY)
    other = words_of.select(F.col("number").alias("match"), F.col("tokens").alias("other"))
    both = pairs.join(words_of, "number").join(other, "match")
    similar = F.size(F.array_intersect("tokens", "other")) >= _needed(F.size("tokens"), F.size("other"), similarity)
    return both.filter(similar).groupBy("number").agg(F.min("match").alias("match"))


def earlier_similar_sets(sets: DataFrame, lines: DataFrame, similarity: float, earliest: bool) -> DataFrame:
    """number and match, for every set that is similar to an earlier one: that one's number.

    Sets that share a rare word form a group. Each set is first compared with
    the earliest set of its groups alone, so a large group of similar lines
    costs one comparison a line. Only sets that remain without a match are
    then compared with all earlier sets of their groups. With `earliest`, match
    is the earliest similar set, for which matched sets look on among the sets
    before their match; otherwise it is any earlier one.
    """
    def by_word(numbered: DataFrame, *more: str) -> DataFrame:
        """A row for each rare word of a set: word and own, a struct of what is compared and the columns `more`."""
        each = numbered.select("number", "size", "parity", "half", *more, F.posexplode("first").alias("at", "word"))
        return each.select("word", F.struct("number", "size", "parity", "half", "at", *more).alias("own"))

    group = Window.partitionBy("word").orderBy("own.number").rowsBetween(Window.unboundedPreceding, 0)
    begun = by_word(sets).withColumn("head", F.first("own").over(group))
    tried = begun.filter((F.col("head.number") < F.col("own.number")) & _can_match("own", "head", similarity))
    tried = stored_alone(tried.groupBy("own.number").agg(F.min("head.number").alias("match")), "first-candidates")
    quick = stored_alone(_verified(tried, sets, lines, similarity), "first-matches")

    # Partners of a set are sought among the numbers below `before`.
    before = F.coalesce("match", "number") if earliest else F.when(F.col("match").isNull(), F.col("number")).otherwise(-1)
    open_ = sets.join(broadcast_if_small(quick, quick.count()), "number", "left").withColumn("before", before).filter("before > 0")

    def pairs_in(part: int) -> DataFrame:
        """Candidate pairs that share a word of one part of the vocabulary."""
        own, partners = (side.filter(F.pmod("word", F.lit(WORD_PARTS)) == part) for side in (by_word(open_, "before"), by_word(sets)))
        both = own.join(partners.withColumnRenamed("own", "partner"), "word")
        found = both.filter((F.col("partner.number") < F.col("own.before")) & _can_match("own", "partner", similarity))
        return stored_alone(found.select("own.number", F.col("partner.number").alias("match")).distinct(), "line-pairs")

    pairs = reduce(DataFrame.union, map(pairs_in, range(WORD_PARTS)))
    rest = _verified(pairs, sets, lines, similarity)
    return quick.union(rest).groupBy("number").agg(F.min("match").alias("match"))


def repeated_lines(
    docs: DataFrame, *, similarity: float = 0.8, least_words: int = 1, earliest: bool = True, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every line that matches an earlier one: place and earlier, the places of both.

    A place is (no_id, doc_id, k1, k2, line); places are compared in this
    order, so documents without an id come last. Lines match if the Jaccard
    similarity of their sets of words (letters lower-cased) is at least
    `similarity`. Lines without words, which part paragraphs, never match, nor do
    those with fewer than least_words distinct words. Rows equal in id and text count as one document.
    earlier is the earliest match, or any earlier one if `earliest` is false, which takes less work.
    """
    lines = stored_alone(line_sets(docs, least_words, id_col, text_col), "line-words", WORD_DICTIONARY)
    sets = stored_alone(distinct_sets(lines, word_rarity(lines), similarity), "distinct-lines")
    matched = stored_alone(earlier_similar_sets(sets, lines, similarity, earliest), "line-matches")
    matches = matched.join(sets.select(F.col("number").alias("match"), F.col("place").alias("similar")), "match").select("number", "similar")
    known = sets.select("set", "number", "n", F.col("place").alias("first_place")).join(matches, "number", "left").filter("n > 1 or similar is not null")
    return (
        lines.select("place", "set").join(known.select("set", "first_place", "similar"), "set")
        .withColumn("earlier", F.coalesce(F.least("similar", "first_place"), "first_place"))
        .filter("earlier < place").select("place", "earlier")
    )


def without_repeated_lines(
    docs: DataFrame, *, similarity: float = 0.8, least_words: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """docs with repeated lines cut from the text, and removed_lines, their numbers from 0.

    All rows stay, also those left with an empty text. A null text stays null.
    An input column named removed_lines is replaced.
    """
    found = repeated_lines(docs, similarity=similarity, least_words=least_words, earliest=False, id_col=id_col, text_col=text_col)
    gone = stored_alone(found.groupBy("place.k1", "place.k2").agg(F.sort_array(F.collect_set("place.line")).alias("removed")), "removed-lines")
    numbers = gone.agg(F.coalesce(F.sum(F.size("removed")), F.lit(0)).alias("n")).first()["n"]
    k1, k2 = row_key(F.col(id_col), F.col(text_col))
    keyed = docs.select(F.struct("*").alias("document"), k1.alias("k1"), k2.alias("k2"))
    rows = keyed.join(broadcast_if_small(gone, numbers), ["k1", "k2"], "left")
    lines = rows.select("document", "removed", F.when(F.col("removed").isNotNull(), F.split(F.col("document")[text_col], "\n")).alias("lines"))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "removed")
    text = F.when(F.col("removed").isNull(), F.col("document")[text_col]).otherwise(F.array_join(F.transform(left, lambda i: F.get("lines", i)), "\n"))
    return lines.select(
        *[(text if c == text_col else F.col("document")[c]).alias(c) for c in docs.columns if c != "removed_lines"],
        F.coalesce("removed", F.array().cast("array<int>")).alias("removed_lines"),
    )
