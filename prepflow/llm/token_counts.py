"""Token counts under a unigram vocabulary.

The best segmentation of a word is a path through its prefixes: the best score
of a prefix comes from a shorter prefix and the piece between them. Words share
prefixes, so distinct words go into a trie and each trie node is scored once.
A node also keeps how many pieces its best path has, which is the token count of
the word that ends there.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable
from math import log

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# White space before a word, as vocabulary files write it.
SPACE = "▁"

# Score of one byte of a character that is in no piece: it is a token of its own.
UNKNOWN_BYTE = -25.0

# Trie nodes that one Python worker keeps before it starts afresh.
MOST_NODES = 250_000

# Longer words share too little to be worth a node for each character.
LONG_WORD = 1_000

TEXTS_AT_ONCE = 200


def zipf_scores(pieces: Iterable[str]) -> dict[str, float]:
    """Log probabilities for pieces listed by falling frequency, after Zipf's law."""
    pieces = list(pieces)
    total = log(sum(1 / r for r in range(1, len(pieces) + 1))) if pieces else 0.0
    return {piece: -log(rank) - total for rank, piece in reversed(list(enumerate(pieces, 1)))}


def load_scores(path: str) -> dict[str, float]:
    """Piece scores of a sentencepiece model file.

    Unigram models state log probabilities. Merge models state only the order
    in which pieces were merged, that is by falling frequency; they are scored
    by that.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    plain = [i for i in range(model.get_piece_size())
             if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    scores = {model.id_to_piece(i): model.get_score(i) for i in plain}
    if any(s != int(s) for s in scores.values()):
        return scores
    return zipf_scores(sorted(scores, key=lambda piece: -scores[piece]))


class PrefixTrie:
    """Scores words with shared prefixes once."""

    def __init__(self, scores: dict[str, float], most_nodes: int = MOST_NODES):
        # Every ending of a piece, with the score if it is a piece itself: a
        # search for the pieces that end at a place stops at the first miss.
        self.endings: dict[str, float | None] = {}
        for piece, score in scores.items():
            for at in range(1, len(piece)):
                self.endings.setdefault(piece[at:], None)
            self.endings[piece] = score
        self.longest = max(map(len, scores), default=1)
        self.most_nodes = most_nodes
        self.clear()

    def clear(self) -> None:
        self.children: dict[tuple[int, str], int] = {}
        self.score, self.pieces = [0.0], [0]
        self.counts: dict[str, int] = {}

    def insert(self, word: str) -> int:
        """Token count of ``word``; of equal scores the path with fewer pieces counts."""
        children, score, pieces, path, node = self.children, self.score, self.pieces, [0], 0
        for end, sign in enumerate(word, 1):
            below = children.get((node, sign))
            if below is None:
                size = len(sign.encode("utf-8", "replace"))
                best = (score[node] + size * UNKNOWN_BYTE, -pieces[node] - size)
                for start in range(end - 1, -1, -1):
                    own = self.endings.get(word[start:end], self)
                    if own is self:
                        break
                    if own is not None:
                        best = max(best, (score[path[start]] + own, -pieces[path[start]] - 1))
                below = children[node, sign] = len(score)
                score.append(best[0])
                pieces.append(-best[1])
            node = below
            path.append(node)
        return pieces[node]

    def count_long(self, word: str) -> int:
        """As :meth:`insert`, but keeps only as many prefixes as the longest piece can reach back."""
        recent = deque([(0.0, 0)], maxlen=self.longest)
        for end, sign in enumerate(word, 1):
            size = len(sign.encode("utf-8", "replace"))
            best = (recent[-1][0] + size * UNKNOWN_BYTE, recent[-1][1] - size)
            for back in range(1, end + 1):
                own = self.endings.get(word[end - back: end], self)
                if own is self:
                    break
                if own is not None:
                    best = max(best, (recent[-back][0] + own, recent[-back][1] - 1))
            recent.append(best)
        return -recent[-1][1]

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text; 0 for a null or blank one."""
        if len(self.score) > self.most_nodes:
            self.clear()
        words = [text.split() if text else [] for text in texts]
        long = []
        for word in sorted(set().union(*words).difference(self.counts)):
            if len(word) < LONG_WORD:
                self.counts[word] = self.insert(SPACE + word)
            else:
                self.counts[word] = self.count_long(SPACE + word)
                long.append(word)
        found = [sum(map(self.counts.__getitem__, some)) for some in words]
        for word in long:
            del self.counts[word]
        return found


# The trie that a Python worker used last, with its scores, so that its tasks share it.
_last: list[tuple[dict[str, float], PrefixTrie]] = []


def token_count(spark: SparkSession, text: Column, scores: dict[str, float]) -> Column:
    """Tokens of whole texts under a unigram vocabulary, which is broadcast (a few MB)."""
    shared = spark.sparkContext.broadcast(scores)

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        if not _last or _last[0][0] is not shared.value:
            _last[:] = [(shared.value, PrefixTrie(shared.value))]
        trie = _last[0][1]
        return pd.Series([n for at in range(0, len(texts), TEXTS_AT_ONCE)
                          for n in trie.count(texts[at: at + TEXTS_AT_ONCE].tolist())], dtype="int64")

    return count(text)
