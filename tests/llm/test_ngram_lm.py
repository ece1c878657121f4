"""Building a trie takes work in proportion to a slice's words, not to its trigrams."""

import numpy as np
import pyarrow as pa

from bazaar.llm import ngram_lm


def test_a_shard_looks_up_each_word_of_a_slice_once(monkeypatch):
    rng = np.random.default_rng(1)
    texts = [" ".join(f"w{i}" for i in rng.integers(0, 30, 200)) for _ in range(20)]
    rows = pa.table({"text": texts, "training": [True] * 20, "slice": [0] * 20})
    sent = ngram_lm._sent(rows, ngram_lm.Spread(np.zeros(0, np.uint64), np.zeros(0, np.int64)), 1)
    read = [ngram_lm._read(sent, 0)]
    asked, search = [], np.searchsorted

    def counted(keys, wanted, **options):
        asked.append(len(wanted) if keys.dtype == np.uint64 else 0)
        return search(keys, wanted, **options)

    monkeypatch.setattr(np, "searchsorted", counted)
    trie = ngram_lm.Trie(ngram_lm._build(read))
    assert sum(asked) <= len(read[0]["hashes"]) == 32  # 30 words, the end and what stands before it
    assert trie.counts("word", trie.find(read[0]["hashes"])).sum() == 20 * 201
