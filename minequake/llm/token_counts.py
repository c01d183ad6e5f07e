"""Token counts of a unigram tokenizer, without making the tokens.

The best segmentation of a text is found by dynamic programming over its characters. An
Aho-Corasick automaton lists the vocabulary pieces that end at each character; each position
keeps only the best score up to it and that path's number of tokens.
"""

from __future__ import annotations

import re

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from minequake.llm import text as T

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
CACHE_WORDS = 1 << 19


#: A run of space marks with what follows it: no vocabulary piece goes on into the next one.
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


def read_pieces(model_file: str) -> list[tuple[str, float]]:
    """The text pieces and scores of a sentence-piece model file, without its control and byte pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
            if not (model.is_unknown(i) or model.is_control(i) or model.is_byte(i) or model.is_unused(i))]


class UnigramCounter:
    """Counts tokens of texts under ``pieces``, a list of (piece, score).

    As unigram tokenizers do, a character that no piece covers alone is unknown and scores ten less
    than the worst piece; adjacent unknown characters make one token, or one token per UTF-8 byte
    with ``byte_fallback``. Between segmentations of equal score up to a position, the one whose
    last piece is longest stays.
    """

    def __init__(self, pieces: list[tuple[str, float]], byte_fallback: bool = False):
        pieces = [(piece, score) for piece, score in dict(pieces).items() if piece]
        self.byte_fallback = byte_fallback
        self.scores = np.array([score for _, score in pieces] + [0.0])
        self.scores[-1] = self.scores[:-1].min(initial=0.0) - UNKNOWN_PENALTY
        self.sizes = np.array([len(piece) for piece, _ in pieces] + [1])
        self.automaton = ahocorasick.Automaton()
        for i, (piece, _) in enumerate(pieces):
            self.automaton.add_word(piece, i)
        if pieces:
            self.automaton.make_automaton()
        self.cache: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text: a space mark comes first and replaces every space."""
        split = [_WORD.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        new = {word for words in split for word in words if word not in self.cache}
        if len(self.cache) + len(new) > CACHE_WORDS:
            self.cache.clear()
            new = {word for words in split for word in words}
        new = list(new)
        self.cache.update(zip(new, self.count_words(new).tolist()))
        return [sum(map(self.cache.__getitem__, words)) for words in split]

    def count_words(self, words: list[str]) -> np.ndarray:
        """Tokens of each non-empty word; the dynamic programme advances in all words at once."""
        if not words:
            return np.zeros(0, np.int64)
        text = "".join(words)
        lengths = np.array([len(word) for word in words])
        first = np.cumsum(lengths) - lengths
        word = np.repeat(np.arange(len(words)), lengths)
        found = (np.fromiter((end << 24 | i for end, i in self.automaton.iter(text)), np.int64)
                 if len(self.automaton) else np.zeros(0, np.int64))
        end, piece = found >> 24, found & 0xFFFFFF
        inside = end + 1 - self.sizes[piece] >= first[word[end]]
        end, piece = end[inside], piece[inside]
        alone = np.ones(len(text), bool)
        alone[end[self.sizes[piece] == 1]] = False
        unknown = np.flatnonzero(alone)
        end = np.concatenate([end, unknown])
        piece = np.concatenate([piece, np.full(len(unknown), len(self.sizes) - 1)])
        # Matches by place in their word, then by end; the longest comes first. A word has one state more than characters.
        place = end - first[word[end]]
        order = np.lexsort((-self.sizes[piece], end, place))
        end, piece, place = end[order], piece[order], place[order]
        target = end + word[end] + 1
        source = target - self.sizes[piece]
        is_unknown = piece == len(self.sizes) - 1
        more = np.ones(len(end), np.int64)
        if self.byte_fallback and is_unknown.any():
            more[is_unknown] = [len(text[i].encode("utf-8", "replace")) for i in end[is_unknown]]
        score = np.zeros(len(text) + len(words))
        count = np.zeros(len(score), np.int64)
        tail = np.zeros(len(score), bool)
        cuts = np.searchsorted(place, np.arange(place[-1] + 2))
        for a, b in zip(cuts[:-1], cuts[1:]):
            total = score[source[a:b]] + self.scores[piece[a:b]]
            new = np.ones(b - a, bool)
            new[1:] = target[a + 1:b] != target[a:b - 1]
            best = np.maximum.reduceat(total, np.flatnonzero(new))
            group = np.cumsum(new) - 1
            hits = np.flatnonzero(total == best[group])
            hits = a + hits[np.unique(group[hits], return_index=True)[1]]
            to, start = target[hits], source[hits]
            joins = is_unknown[hits] & tail[start] & (not self.byte_fallback)
            score[to], count[to], tail[to] = best, count[start] + np.where(joins, 0, more[hits]), is_unknown[hits]
        return count[first + lengths + np.arange(len(words))]


def count_tokens(docs: DataFrame, pieces: list[tuple[str, float]], byte_fallback: bool = False) -> DataFrame:
    """Add ``n_tokens`` to every row of ``docs``: the tokens of its whole ``text``.

    Words are counted one by one, frequent short words once per task. That is exact because no piece may go
    on from a word into the next one; a vocabulary with such a piece is refused. Null and empty texts have no
    tokens. A column named ``n_tokens`` is replaced; all others, and repeated rows, stay.
    """
    if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece, _ in pieces):
        raise ValueError("a piece of the vocabulary crosses a word start")
    shared = docs.sparkSession.sparkContext.broadcast((pieces, byte_fallback))
    docs = docs.drop("n_tokens")
    names = [f.name for f in docs.schema.fields]

    def count(batches):
        counter = UnigramCounter(*shared.value)
        for batch in batches:
            for part in T.slices(batch):
                totals = counter.count(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(n) for n in names), pa.array(totals, pa.int64())], [*names, "n_tokens"])

    return docs.mapInArrow(count, T.extended(docs, "n_tokens long"))
