"""Scoring texts with a trigram model kept in sharded Elias-Fano tries."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from dataclasses import dataclass
from mmap import ACCESS_READ, mmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.llm.elias_fano import Sequence, encode, pack, unpack
from bazaar.llm.text import stored

# Tokens a trie shard is built from, and scored with, in one task.
SHARD_TOKENS = 2_000_000
# A word with more than this part of a shard's tokens is spread over the shards.
SPREAD_PART = 16
# Bytes of text that a task tokenizes at a time.
SLICE_BYTES = 8 << 20


# The upper 48 bits of its hash stand for a word. Among 10^9 words, 4 in a million new ones look known.
UNUSED_BITS = np.uint64(16)
# Ends every text; no word holds a line break.
END = np.uint64(xxhash.xxh64_intdigest(b"\n")) >> UNUSED_BITS
# Stands before the END that goes before a text's first word; no word is two line breaks.
NOTHING = np.uint64(xxhash.xxh64_intdigest(b"\n\n")) >> UNUSED_BITS
NONE = -1


@dataclass
class Spread:
    """The words that are spread over the shards, in order, and their training counts."""

    words: np.ndarray
    counts: np.ndarray


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of each wanted key among the sorted keys, or NONE."""
    if not len(keys):
        return np.full(len(wanted), NONE, np.int64)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, NONE)


@dataclass
class Tokens:
    """All tokens of a batch: distinct words (as hashes), each token's word and text, and which begin a text."""

    words: np.ndarray
    word: np.ndarray
    text: np.ndarray
    first: np.ndarray


def tokenize(texts: pa.Array) -> Tokens:
    """Words without ASCII white space, A to Z lower-cased, and END after each text's last."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    coded = pc.list_flatten(split).dictionary_encode()
    text = pc.list_parent_indices(split).to_numpy().astype(np.int64)
    names = coded.dictionary.cast(pa.binary()).to_pylist()
    word = coded.indices.to_numpy().astype(np.int64)
    if b"" in names:
        full = word != names.index(b"")
        word, text = word[full], text[full]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, names), np.uint64, len(names)) >> UNUSED_BITS
    ends = np.cumsum(np.bincount(text, minlength=len(texts)) + 1) - 1
    all_words, all_texts = np.full(len(word) + len(texts), len(names), np.int64), np.zeros(len(word) + len(texts), np.int64)
    at = np.arange(len(word)) + text
    all_words[at], all_texts[at], all_texts[ends] = word, text, np.arange(len(texts))
    first = np.zeros(len(all_words), bool)
    first[np.concatenate([[0], ends[:-1] + 1]) if len(ends) else []] = True
    return Tokens(np.append(hashes, END), all_words, all_texts, first)


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches cut into runs of rows with about SLICE_BYTES of text; one text is never cut."""
    for b in batches:
        sizes = pc.fill_null(pc.binary_length(b.column("text")), 0).to_numpy().astype(np.int64)
        at = np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE_BYTES, prepend=-1))
        for lo, hi in zip(at, np.append(at[1:], b.num_rows)):
            yield b.slice(lo, hi - lo)


def _history(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """For each token the numbers of the word before it and of the one before that.

    END stands before a text's first word, and NOTHING, numbered after all
    words, before that.
    """
    end, nothing = len(tokens.words) - 1, len(tokens.words)
    one = np.concatenate([[end], tokens.word[:-1]])[: len(tokens.word)]
    one[tokens.first] = end
    two = np.concatenate([[nothing], one[:-1]])[: len(one)]
    two[tokens.first] = nothing
    return one, two


def _order(word: np.ndarray, one: np.ndarray, two: np.ndarray, size: int) -> np.ndarray:
    """The order by word and both histories, all numbered below size."""
    if size > 1 << 21:
        return np.lexsort((two, one, word))
    return np.argsort((word << 42) | (one << 21) | two)


def _shard_of(word: np.ndarray, spread: np.ndarray, one: np.ndarray, shards: int) -> np.ndarray:
    """The shard of a word; that of a spread word depends on the word before too."""
    mixed = word + np.where(spread, one, np.uint64(0)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return ((mixed >> np.uint64(33)) % np.uint64(shards)).astype(np.int64)


def _squeeze(a: np.ndarray) -> bytes:
    """An array as compressed bytes, the first byte of every number first, which compress better together."""
    planes = np.empty((a.itemsize, len(a)), np.uint8)
    for i, plane in enumerate(planes):
        plane[:] = (a >> a.dtype.type(8 * i)).astype(np.uint8)
    return a.nbytes.to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _restore(value: pa.Scalar, kind: type) -> np.ndarray:
    data = value.as_py()
    planes = np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def quantise(n: np.ndarray) -> np.ndarray:
    """Counts in 16 bits: exact below 2048, else their upper 11 bits and how many follow."""
    shift = np.maximum(np.frexp(n.astype(np.float64))[1] - 11, 0).astype(np.int64)
    return ((shift << 11) | (n >> shift)).astype(np.uint16)


def restore_counts(code: np.ndarray) -> np.ndarray:
    """The middle of each code's range of counts: at most 1 part in 2048 off."""
    shift = (code >> 11).astype(np.int64)
    return ((code & 2047).astype(np.int64) << shift) + ((1 << shift) >> 1)


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Starts of the runs of equal keys."""
    change = np.ones(len(keys[0]), bool)
    change[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    return np.flatnonzero(change)


def _count_words(texts: DataFrame) -> DataFrame:
    """word (hash) and n over all texts, END included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            t = tokenize(b.column("text"))
            n = np.bincount(t.word, minlength=len(t.words))
            used = n > 0
            yield pa.RecordBatch.from_arrays([pa.array(t.words[used].view(np.int64)), pa.array(n[used])], names=["word", "n"])

    return texts.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


# Distinct trigrams of a slice in one shard: places in hashes, and their count in training texts.
# The hashes rise and travel as differences.
TRIGRAMS = {"word": np.int32, "one": np.int32, "two": np.int32, "run": np.int32, "hashes": np.uint64}


@dataclass
class Trigrams:
    """The distinct trigrams of a slice by shard, then in the order of their words' hashes.

    The order depends on the texts alone, not on the order of the rows.
    word, one and two are places in hashes, run counts each trigram's tokens, and
    token_of lists all tokens, trigram by trigram.
    """

    tokens: Tokens
    hashes: np.ndarray
    shard: np.ndarray
    word: np.ndarray
    one: np.ndarray
    two: np.ndarray
    run: np.ndarray
    token_of: np.ndarray


def _trigrams(texts: pa.Array, spread: Spread, shards: int) -> Trigrams:
    t = tokenize(texts)
    hashes, place = np.unique(np.append(t.words, NOTHING), return_inverse=True)
    word, one, two = (place[x] for x in (t.word, *_history(t)))
    shard = _shard_of(hashes[word], (_find(spread.words, hashes) >= 0)[word], hashes[one], shards)
    order = _order(word, one, two, len(hashes))
    # Numpy sorts short integers by their digits, in one pass or two.
    order = order[np.argsort(shard[order].astype(np.min_scalar_type(shards)), kind="stable")]
    shard, word, one, two = (x[order] for x in (shard, word, one, two))
    starts = _runs(word, one, two)
    return Trigrams(t, hashes, *(x[starts] for x in (shard, word, one, two)), np.diff(np.append(starts, len(word))), order)


def _sent(rows: pa.Table, spread: Spread, shards: int) -> pa.Table:
    """A slice's trigrams as one row of packed columns for each shard."""
    g = _trigrams(rows.column("text").combine_chunks(), spread, shards)
    training = rows.column("training").to_numpy()[g.tokens.text[g.token_of]].astype(np.int64)
    run = np.add.reduceat(training, np.cumsum(g.run) - g.run)
    bounds = np.append(_runs(g.shard), len(g.shard))
    packed = {c: [] for c in TRIGRAMS}
    place = np.empty(len(g.hashes), np.int32)
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        used = [x[lo:hi] for x in (g.word, g.one, g.two)]
        names = np.sort(np.concatenate(used))
        names = names[_runs(names)]
        place[names] = np.arange(len(names))
        for c, x in zip(TRIGRAMS, [*(place[x] for x in used), run[lo:hi].astype(np.int32), np.diff(g.hashes[names], prepend=np.uint64(0))]):
            packed[c].append(_squeeze(x))
    slices_ = pa.array(np.full(len(bounds) - 1, rows.column("slice")[0].as_py()), pa.int64())
    return pa.table({"slice": slices_, "shard": pa.array(g.shard[bounds[:-1]], pa.int32())} | {c: pa.array(x, pa.binary()) for c, x in packed.items()})


def _read(blobs: pa.Table, i: int) -> dict[str, np.ndarray]:
    read = {c: _restore(blobs.column(c)[i], kind) for c, kind in TRIGRAMS.items()}
    return read | {"hashes": np.cumsum(read["hashes"])}


def _level(parent: np.ndarray, child: np.ndarray, parents: int, name: str) -> dict[str, np.ndarray]:
    """A trie level: pointers to each parent's range, and the children's histories.

    Histories are written relative to the last one of the parent before, so
    the whole level rises and codes well.
    """
    pointers = np.searchsorted(parent, np.arange(parents + 1))
    last = np.zeros(parents, np.uint64)
    filled = pointers[1:] > pointers[:-1]
    last[filled] = child[pointers[1:][filled] - 1].astype(np.uint64) + np.uint64(1)
    base = np.concatenate([[np.uint64(0)], np.cumsum(last)])[:-1].astype(np.uint64)
    return encode(pointers, f"{name}.pointer") | encode(base[parent] + child.astype(np.uint64) + np.uint64(1), f"{name}.history")


def _build(read: list[dict[str, np.ndarray]]) -> bytes:
    """One shard's trie of training counts: words, then the words before them, then those before these."""
    learned, names = [], []
    for r in read:
        seen = r["run"] > 0
        learned.append([r[c][seen] for c in ("word", "one", "two")] + [r["run"][seen].astype(np.int64)])
        used = np.zeros(len(r["hashes"]), bool)
        for x in learned[-1][:3]:
            used[x] = True
        names.append(r["hashes"][used])
    words = np.sort(np.concatenate(names))
    words = words[_runs(words)]
    # A slice lists each word once, so few are searched for.
    places = [np.searchsorted(words, r["hashes"]) for r in read]
    word, one, two = (np.concatenate([at[part[i]] for at, part in zip(places, learned)]) for i in range(3))
    run = np.concatenate([part[3] for part in learned])
    order = _order(word, one, two, len(words))
    word, one, two, run = word[order], one[order], two[order], run[order]

    counts = np.zeros(len(words), np.int64)
    np.add.at(counts, word, run)
    pairs, triples = _runs(word, one), _runs(word, one, two)
    pair_of = np.searchsorted(pairs, triples, side="right") - 1
    return pack(
        encode(words, "word") | _level(word[pairs], one[pairs], len(words), "one") | _level(pair_of, two[triples], len(pairs), "two")
        | {"word.n": counts, "one.n": quantise(np.add.reduceat(run, pairs)), "two.n": quantise(np.add.reduceat(run, triples))}
    )


class Trie:
    """A shard's trie, read from a memory-mapped file."""

    def __init__(self, buffer):
        self.arrays, _ = unpack(buffer)
        self.word = Sequence(self.arrays, "word")
        self.levels = {k: (Sequence(self.arrays, f"{k}.pointer"), Sequence(self.arrays, f"{k}.history")) for k in ("one", "two")}

    def find(self, words: np.ndarray) -> np.ndarray:
        """Each word's place, or NONE."""
        at = np.minimum(self.word.successor(words, np.zeros(len(words), np.int64), np.full(len(words), self.word.n)), self.word.n - 1)
        return np.where(self.word[at] == words, at, NONE)

    def child(self, level: str, parent: np.ndarray, history: np.ndarray) -> np.ndarray:
        """The place of each parent's child with the history, or NONE."""
        pointer, histories = self.levels[level]
        place = np.full(len(parent), NONE)
        ask = np.flatnonzero((parent >= 0) & (history >= 0))
        start, end = pointer[parent[ask]].astype(np.int64), pointer[parent[ask] + 1].astype(np.int64)
        base = np.where(start > 0, histories[np.maximum(start - 1, 0)], np.uint64(0))
        wanted = base + history[ask].astype(np.uint64) + np.uint64(1)
        at = histories.successor(wanted, start, end)
        found = at < end
        found[found] = histories[at[found]] == wanted[found]
        place[ask[found]] = at[found]
        return place

    def counts(self, level: str, place: np.ndarray) -> np.ndarray:
        """The level's counts at the places, 0 for NONE: exact for words, codes of `quantise` below them."""
        return np.where(place >= 0, self.arrays[f"{level}.n"][place], 0)


def _log_p(g: Trigrams, counts: list[np.ndarray], n: int, v: int, prior: float) -> tuple[np.ndarray, np.ndarray]:
    """Log10 of each trigram's last word's own probability, and of that after its history.

    All trigrams of the slice are given. A history is itself the end of the
    trigram one token before, so its count is among theirs.
    """
    own, pair, triple = counts
    word, one, two, size = g.word, g.one, g.two, len(g.hashes)
    seen = np.zeros(size, np.int64)
    seen[word] = own
    pairs, first = np.unique(word * size + one, return_index=True)
    history = one * size + two
    known = g.hashes[two] != NOTHING
    pair_seen = np.where(known, pair[first[np.minimum(np.searchsorted(pairs, history), len(pairs) - 1)]], 0)
    base = (own + 0.5) / (n + 0.5 * (v + 1))
    p = (pair + prior * base) / (seen[one] + prior)
    return np.log10(base), np.log10(np.where(known, (triple + prior * p) / (pair_seen + prior), p))


def score_texts(
    docs: DataFrame, training: Column, *, id_col: str = "doc_id", text_col: str = "text", prior: float = 1000.0, shard_tokens: int = SHARD_TOKENS
) -> DataFrame:
    """Log10 probability of every whole text under a trigram model of the training rows.

    One row per input row: doc_id, n_tokens (words and one end), n_known
    (tokens seen in training), train_tokens, base_score (each token by its own
    frequency) and score (each token after the two before it).

    A probability is a mix of the count after the history and `prior` times
    the probability after the shorter history, so the model sums to 1. Every
    history seen in training counts. Counts above 2048 of word pairs and
    trigrams are rounded to 11 bits.

    Texts are dealt into slices. Each slice sends its distinct trigrams, once,
    to the shard of their last word; a frequent word is spread by the word
    before it. A shard builds its trie from those of training texts, maps it
    from a file of its own and answers every slice with counts alone. The slice
    then finds the same trigrams again and adds up its texts' probabilities.

    Null and empty texts have the end token only. Without training rows every
    token is unknown. Rows equal in id and text get equal scores. docs must give
    the same rows in the same order when read again, as stored tables do.
    """
    size = docs.agg(F.coalesce(F.sum(F.octet_length(F.col(text_col).cast("string"))), F.lit(0)).alias("bytes")).first()["bytes"]
    # Numbered rows, so that copies of one row don't gather in a slice.
    part = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(-(-size // SLICE_BYTES) or 1))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"), F.coalesce(training, F.lit(False)).alias("training"), part.alias("slice"))

    words = stored(_count_words(docs.filter(training).select(F.col(text_col).cast("string").alias("text"))), "word-counts")
    facts = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    n, v = facts["n"], facts["v"]
    shards = max(1, -(-n // shard_tokens))
    # At most SPREAD_PART words a shard.
    often = words.filter(F.col("n") > F.lit(shard_tokens // SPREAD_PART)).toPandas()
    keys = often["word"].to_numpy(np.int64).view(np.uint64)
    spread = Spread(np.sort(keys), often["n"].to_numpy(np.int64)[np.argsort(keys)])
    counted = {"own": np.int64, "pair": np.uint16, "triple": np.uint16}

    def send(rows: pa.Table) -> pa.Table:
        return _sent(rows, spread, shards)

    def count(blobs: pa.Table) -> pa.Table:
        read = [_read(blobs, i) for i in range(len(blobs))]
        model = None
        if any(r["run"].any() for r in read):
            with tempfile.TemporaryFile() as file:
                file.write(_build(read))
                file.flush()
                model = Trie(mmap(file.fileno(), 0, access=ACCESS_READ))
        found = {c: [] for c in counted}
        for r in read:
            own, pair, triple = np.zeros(len(r["hashes"]), np.int64), np.zeros(len(r["word"]), np.int64), np.zeros(len(r["word"]), np.int64)
            if model:
                place = model.find(r["hashes"])
                own = model.counts("word", place)
                # Trigrams with the same last two words stand together and share a node.
                pairs = _runs(r["word"], r["one"])
                node = model.child("one", place[r["word"][pairs]], place[r["one"][pairs]])
                node = np.repeat(node, np.diff(pairs, append=len(r["word"])))
                pair, triple = model.counts("one", node), model.counts("two", model.child("two", node, place[r["two"]]))
            at = _find(spread.words, r["hashes"])
            own[at >= 0] = spread.counts[at[at >= 0]]  # their other tokens are in other shards
            for (c, kind), x in zip(counted.items(), (own[r["word"]], pair, triple)):
                found[c].append(_squeeze(x.astype(kind)))
        return pa.table({c: blobs.column(c) for c in ("slice", "shard")} | {c: pa.array(x, pa.binary()) for c, x in found.items()})

    def add(rows: pa.Table, answers: pa.Table) -> pa.Table:
        g = _trigrams(rows.column("text").combine_chunks(), spread, shards)
        answers = answers.sort_by("shard")
        own, pair, triple = (np.concatenate([_restore(x, kind) for x in answers.column(c)]) for c, kind in counted.items())
        if len(own) != len(g.word):
            raise ValueError("the documents changed between two reads; store them first")
        base, log_p = _log_p(g, [own, restore_counts(pair), restore_counts(triple)], n, v, prior)
        text = g.tokens.text[g.token_of]
        tokens, known, base, log_p = np.bincount(text), *(np.bincount(text, np.repeat(x, g.run)) for x in (own > 0, base, log_p))
        return pa.table({
            "doc_id": rows.column("doc_id"), "n_tokens": tokens.astype(np.int64), "n_known": known.astype(np.int64),
            "train_tokens": np.full(len(tokens), n, np.int64), "base_score": base, "score": log_p,
        })

    packed = ", ".join(f"{c} binary" for c in TRIGRAMS)
    sent = texts.groupBy("slice").applyInArrow(send, f"slice bigint, shard int, {packed}")
    answers = sent.groupBy("shard").applyInArrow(count, "slice bigint, shard int, own binary, pair binary, triple binary")
    id_type = texts.schema["doc_id"].dataType.simpleString()
    scores = f"doc_id {id_type}, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return texts.groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(add, scores)
