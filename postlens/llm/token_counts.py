"""Token counts by a unigram model, computed once per shared word prefix."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import cached_property
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.common import by_size, text_function

#: Marks the start of a word in the vocabulary.
WORD_START = "▁"
#: Characters of the longest word whose tokens are stored; longer ones rarely return.
LONGEST_WORD = 64


def ranked_pieces(path: str) -> dict[str, float]:
    """Log weights of the pieces of a SentencePiece model file.

    The file lists pieces by falling frequency; the weight of the piece at
    rank r is taken as 1 / (r + 2), as frequencies of words and pieces
    roughly fall with their rank.  That is where ``learn_weights`` starts
    from.  Control and byte pieces are left out.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    usable = [i for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    ranks = sorted(usable, key=lambda i: (-model.get_score(i), i))
    return {model.id_to_piece(i): -math.log(r + 2) for r, i in enumerate(ranks)}


class TokenTrie:
    """The best segmentation of every prefix in a trie of words.

    A node's score is the highest sum of piece weights over all ways to cut
    the prefix into pieces, with its number of tokens (the fewest among equal
    scores).  It depends on the prefix alone, so words that share a prefix
    share the work.  A character that no piece covers counts as one token for
    each of its UTF-8 bytes.

    Words inserted in sorted order visit the trie depth first.  Each node is
    then computed once, and only those on the way to the last word are held.
    Any other order gives the same results with more work.  The tokens of
    whole words are stored until there are ``max_words``.
    """

    def __init__(self, pieces: Mapping[str, float], max_words: int = 1_000_000):
        # The pieces by character: weight and number of the piece that ends
        # there, if any, and the characters that may follow.
        self.heads: dict[str, list] = {}
        for number, (piece, weight) in enumerate(pieces.items()):
            following = self.heads
            for char in piece:
                place = following.setdefault(char, [-math.inf, None, {}])
                following = place[2]
            place[:2] = weight, number
        self.unknown = min(pieces.values(), default=0.0) - 10.0
        self.max_words = max_words
        self.terminal: dict[str, int] = {}
        # One entry per character of the last word: score, tokens, start and
        # number of the last piece, and the pieces that may go on.
        self.word = ""
        self.scores, self.tokens, self.starts, self.numbers = [0.0], [0], [0], [None]
        self.begun: list[list[tuple]] = [[(0, self.heads)]]

    def count(self, texts: list[list[str]]) -> list[int]:
        """Tokens of each text, given as its words."""
        new = sorted(set(chain.from_iterable(texts)).difference(self.terminal))
        self.terminal.update(zip(new, map(self.insert, new)))
        counts = [sum(map(self.terminal.__getitem__, words)) for words in texts]
        for word in new:
            if len(word) > LONGEST_WORD:
                del self.terminal[word]
        if len(self.terminal) > self.max_words:
            self.terminal.clear()
        self.insert("")
        return counts

    def pieces(self, word: str) -> list[int | None]:
        """Numbers of the pieces, last first, of the best segmentation of a
        word; None for a character that no piece covers."""
        self.insert(word)
        end, found = len(self.word), []
        while end:
            found.append(self.numbers[end])
            end = self.starts[end]
        return found

    def insert(self, word: str) -> int:
        """Go on to ``word`` from the prefix it shares with the last one.
        Returns its tokens."""
        word = WORD_START + word
        end = 0
        for char, last in zip(word, self.word):
            if char != last:
                break
            end += 1
        self.word = word
        scores, tokens, begun = self.scores, self.tokens, self.begun
        for entries in (scores, tokens, self.starts, self.numbers, begun):
            del entries[end + 1:]
        for char in islice(word, end, None):
            size = 1 if char.isascii() else len(char.encode())
            score, count, cut, piece = scores[end] + size * self.unknown, tokens[end] + size, end, None
            going = []
            for start, following in begun[end]:
                if char in following:
                    weight, number, after = following[char]
                    if after:
                        going.append((start, after))
                    weight += scores[start]
                    if weight > score or weight == score and tokens[start] + 1 < count:
                        score, count, cut, piece = weight, tokens[start] + 1, start, number
            end += 1
            going.append((end, self.heads))
            scores.append(score)
            tokens.append(count)
            self.starts.append(cut)
            self.numbers.append(piece)
            begun.append(going)
        return tokens[end]


class SharedTrie:
    """Weights on their way to the workers, each of which builds one trie and
    keeps it between tasks."""

    def __init__(self, weights: Mapping[str, float]):
        self.weights = dict(weights)

    @cached_property
    def trie(self) -> TokenTrie:
        return TokenTrie(self.weights)


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every distinct ``word`` of all texts, with its number ``n`` of occurrences."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())],
                                              ["word", "n"])

        for batch in batches:
            for body in batch.column(0).to_pylist():
                words.update(body.split() if body else ())
                if len(words) > 500_000:
                    yield counted()
                    words.clear()
        yield counted()

    return docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def learn_weights(words: DataFrame, pieces: Mapping[str, float], rounds: int = 2) -> dict[str, float]:
    """Log probabilities of ``pieces`` in a corpus, by expectation maximisation.

    ``words`` holds distinct words (``word``) with their occurrences (``n``),
    best sorted within its partitions.
    Each round cuts every word into its most probable pieces and takes the
    shares of the pieces, each counted once more than it occurs, as their new
    probabilities.  The given weights start the first round; without words
    they stay.  One row per piece reaches the driver, however many words.
    """
    weights = dict(pieces)
    for _ in range(rounds):
        shared = words.sparkSession.sparkContext.broadcast(weights)

        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            trie = TokenTrie(shared.value)
            seen: Counter[int | None] = Counter()
            for batch in batches:
                for word, n in zip(*(c.to_pylist() for c in batch.columns)):
                    for piece in trie.pieces(word):
                        seen[piece] += n
            del seen[None]
            yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.int32()), pa.array(seen.values(), pa.int64())],
                                             ["piece", "n"])

        found = words.select("word", "n").mapInArrow(cut, "piece int, n long").groupBy("piece").agg(F.sum("n")).collect()
        if not found:
            break
        counts = dict(map(tuple, found))
        total = math.log(sum(counts.values()) + len(weights))
        weights = {piece: math.log(counts.get(i, 0) + 1) - total for i, piece in enumerate(weights)}
    return weights


def count_tokens(docs: DataFrame, weights: Mapping[str, float], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Words and unigram tokens of every whole text, by the log weights of pieces.

    Returns ``key``, ``n_words`` and ``n_tokens``.  Words are cut at white
    space.  Null and empty texts have none.  Each worker keeps one trie of
    bounded size, so nothing is shuffled or gathered.
    """
    shared = docs.sparkSession.sparkContext.broadcast(SharedTrie(weights))

    def count(texts: list[str | None]) -> pa.Array:
        trie, words_of, tokens_of = shared.value.trie, [], []
        for start, end in by_size(texts):
            words = [body.split() if body else [] for body in texts[start:end]]
            words_of += map(len, words)
            tokens_of += trie.count(words)
        return pa.StructArray.from_arrays([pa.array(words_of, pa.int64()), pa.array(tokens_of, pa.int64())],
                                          ["n_words", "n_tokens"])

    counts = text_function(count, "struct<n_words:bigint,n_tokens:bigint>")(F.col(text))
    return docs.select(F.col(key), counts.alias("_counts")).select(key, "_counts.*")
