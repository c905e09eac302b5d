"""Token counts of words without an end: equal to those of short ones, in bounded memory."""

from __future__ import annotations

import random
import tracemalloc

from prepflow.llm import token_counts
from prepflow.llm.jobs import PIECES, vocabulary_path


def test_long_words_are_counted_alike_in_bounded_memory():
    trie = token_counts.PrefixTrie(token_counts.load_scores(vocabulary_path(name=PIECES)))
    rng = random.Random(3)
    for n in (1, 2, 17, 400, 3_000):
        word = "".join(rng.choices("etaoinshré世😀", k=n))
        assert trie.count_long(word) == trie.insert(word)
    word = "".join(rng.choices("etaoinsh", k=200_000))
    trie.clear()
    tracemalloc.start()
    total, = trie.count([f"a {word} {word}"])
    kept, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert total > 2 * 20_000 and most < 5_000_000 and not set(trie.counts) - {"a"}
