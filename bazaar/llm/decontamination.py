"""Finding benchmark passages in training documents with a positional inverted index."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.llm.text import PLAIN_WORD, broadcast_if_small, lower_ascii, row_key, stored, without_rows, words

# Closes every text: its posting holds the document's length. No word is empty.
END = ""
# So many of a window's rare words must stand at their places before it is compared in full.
IN_PLACE = 3


def item_terms(benchmark: DataFrame, window: int, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The words of each distinct item text: item, item_id, place, term, length, span.

    span is the number of words of the item's windows: `window`, or all words
    of a shorter item. Items without words have none.
    """
    found = benchmark.select(
        F.col(id_col).alias("item_id"), F.xxhash64(F.col(id_col), F.col(text_col)).alias("item"), words(lower_ascii(F.col(text_col)), PLAIN_WORD).alias("words")
    ).dropDuplicates(["item"])
    return found.withColumn("length", F.size("words")).select(
        "item", "item_id", "length", F.least("length", F.lit(window)).alias("span"), F.posexplode("words").alias("place", "word")
    ).withColumn("term", F.xxhash64("word"))


def positional_index(docs: DataFrame, vocabulary: DataFrame, n_terms: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Postings of the vocabulary's words in all documents: document, term, position.

    Every document also has the posting of END, at the position that equals
    its number of words, with its id and row key.
    """
    k1, k2 = row_key(F.col(id_col), F.col(text_col))
    texts = docs.select(
        F.monotonically_increasing_id().alias("document"),
        F.col(id_col).alias("doc_id"),
        k1.alias("k1"),
        k2.alias("k2"),
        F.concat(words(lower_ascii(F.col(text_col)), PLAIN_WORD), F.array(F.lit(END))).alias("words"),
    )
    postings = texts.select("document", "doc_id", "k1", "k2", F.posexplode("words").alias("position", "word"))
    wanted = vocabulary.select("word").union(docs.sparkSession.createDataFrame([(END,)], "word string"))
    last = F.col("word") == END
    return postings.join(broadcast_if_small(wanted, n_terms), "word", "left_semi").select(
        "document", F.xxhash64("word").alias("term"), "position", *[F.when(last, F.col(c)).alias(c) for c in ("doc_id", "k1", "k2")]
    )


def _rarest_words(items: DataFrame, frequency: DataFrame, window: int, changed: int) -> DataFrame:
    """The places of each window's rarest words in the documents: item, place, term, least.

    There are `changed` more of them than must be in place, so a window with so
    many words replaced still has `least` of them. A shorter item has one
    window, which ends with the item, so one frame serves all.
    """
    known = items.join(frequency, "term", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    ahead = Window.partitionBy("item").orderBy("place").rowsBetween(0, window - 1)
    rare = F.slice(F.sort_array(F.collect_list(F.struct("n", "place", "term")).over(ahead)), 1, IN_PLACE + changed)
    starts = known.withColumn("rare", rare).filter(F.col("place") + F.col("span") <= F.col("length"))
    return starts.select("item", F.greatest(F.least("span", F.lit(IN_PLACE + changed)) - changed, F.lit(1)).alias("least"), F.explode("rare").alias("r")).select(
        "item", "least", F.col("r.place").alias("place"), F.col("r.term").alias("term")
    ).distinct()


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    changed: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """All places where windows of benchmark items stand in documents.

    Returns (documents, matches). documents has one row per input row:
    document, doc_id, k1, k2, n_words. matches has document, item_id, start
    (word from 0), span and words_in_place: an exact phrase match has them all;
    a proximity match has at most `changed` words replaced. Words beyond the
    document's edge count as replaced, so start can lie before 0.

    Postings are stored once. The lists of each window's rarest words are
    shifted by their offsets and intersected; only where enough of them meet are
    the item's other words looked up. Null and empty texts have no words.
    """
    items = stored(item_terms(benchmark, window, item_id_col, item_text_col), "benchmark-terms")
    vocabulary = items.select("word").distinct()
    index = stored(positional_index(docs, vocabulary, vocabulary.count(), id_col, text_col), "positional-index")
    frequency = index.groupBy("term").agg(F.count("*").alias("n"))
    rare = stored(_rarest_words(items, frequency, window, changed), "rare-terms")

    start = (F.col("position") - F.col("place")).alias("shift")
    lists = index.select("document", "term", "position").join(broadcast_if_small(rare, rare.count()), "term")
    met = lists.groupBy("document", "item", start).agg(F.count("*").alias("n"), F.min("least").alias("least")).filter("n >= least")
    aligned = stored(met.select("document", "item", "shift"), "aligned-items")

    touched = aligned.select("document").distinct()
    postings = index.select("document", "term", "position").join(broadcast_if_small(touched, touched.count()), "document", "left_semi")
    expected = aligned.join(items.select("item", "item_id", "place", "term", "span", "length"), "item").withColumn("position", F.col("shift") + F.col("place"))
    stands = expected.join(postings.withColumn("stands", F.lit(1)), ["document", "position", "term"], "left")

    spans = Window.partitionBy("document", "item", "shift").orderBy("place")
    inside = F.coalesce(F.sum("stands").over(spans.rowsBetween(0, window - 1)), F.lit(0))
    matches = (
        stands.withColumn("words_in_place", inside)
        .filter((F.col("place") + F.col("span") <= F.col("length")) & (F.col("words_in_place") >= F.greatest(F.col("span") - changed, F.lit(1))))
        .select("document", "item_id", F.col("position").alias("start"), "span", "words_in_place")
    )
    documents = index.filter(F.col("term") == F.xxhash64(F.lit(END))).select("document", "doc_id", "k1", "k2", F.col("position").alias("n_words"))
    return documents, matches


def contamination(docs: DataFrame, benchmark: DataFrame, *, window: int = 10, id_col: str = "doc_id", text_col: str = "text", **names) -> DataFrame:
    """Benchmark words in each document: one row per input row.

    Columns: doc_id, k1, k2, n_words, n_hit (words inside an exact window
    match), items (sorted ids, as text, of the items with one; an item without
    an id adds words but no id) and n_near (starts of windows matched but for
    a few words).
    """
    documents, matches = find_passages(docs, benchmark, window=window, id_col=id_col, text_col=text_col, **names)
    found = stored(matches, "passages")
    exact = found.filter("words_in_place = span")
    ends = exact.groupBy("document", "start").agg(F.max(F.col("start") + F.col("span")).alias("end"))
    earlier = F.max("end").over(Window.partitionBy("document").orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    new = F.col("end") - F.greatest("start", F.coalesce("reached", F.lit(0)))
    hits = ends.withColumn("reached", earlier).groupBy("document").agg(F.sum(F.greatest(new, F.lit(0))).alias("n_hit"))
    items = exact.groupBy("document").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    near = found.filter("words_in_place < span").groupBy("document").agg(F.count_distinct("start").alias("n_near"))
    return (
        documents.join(hits, "document", "left").join(items, "document", "left").join(near, "document", "left")
        .select(
            "doc_id", "k1", "k2", F.col("n_words").cast("long"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"), F.coalesce("n_near", F.lit(0)).alias("n_near"),
        )
    )


def uncontaminated(docs: DataFrame, benchmark: DataFrame, *, window: int = 10, id_col: str = "doc_id", text_col: str = "text", **names) -> DataFrame:
    """The documents without any exact window match; columns unchanged."""
    found = contamination(docs, benchmark, window=window, id_col=id_col, text_col=text_col, **names)
    return without_rows(docs, found.filter("n_hit > 0"), id_col, text_col)
