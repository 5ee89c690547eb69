"""Count the tokens of whole texts under a unigram vocabulary.

A text is cut at white space.  Each distinct word is split into the vocabulary
pieces with the best total score.  Words are visited in the order of a trie, so
that the best scores up to each character are computed once for all words that
begin alike, and the token count is stored where a word ends.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.tables import read_table

SPACE = "▁"
WORDS_REMEMBERED = 1_000_000
VOCABULARY_FILE = "piece_bpe_32k.model"


def load_pieces(path: str) -> dict[str, float]:
    """Pieces of a SentencePiece model file with unigram scores.

    Files of byte-pair models hold ranks instead of probabilities; the score
    of a piece is then the log of its share under Zipf's law.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    plain = [i for i in range(model.get_piece_size())
             if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    ranked = sorted(plain, key=lambda i: (-model.get_score(i), i))
    return {model.id_to_piece(i): -math.log(rank) for rank, i in enumerate(ranked, 10)}


class TrieCounter(dict):
    """Token counts by word.  A character without a piece costs one token for
    each of its bytes."""

    def __init__(self, pieces: Mapping[str, float]):
        super().__init__()
        self.pieces, self.longest = pieces, max(map(len, pieces), default=1)
        self.unknown = min(pieces.values(), default=0.0) - 10.0

    def learn(self, words: Iterable[str]) -> None:
        """Count the tokens of new words."""
        pieces, longest = self.pieces, self.longest
        # Along the current path of the trie: best score and its token count.
        path, scores, counts = SPACE, [0.0], [0]
        scores.append(pieces.get(SPACE, self.unknown))
        counts.append(1 if SPACE in pieces else len(SPACE.encode()))
        for word in sorted(words):
            node = SPACE + word
            same = len(os.path.commonprefix((path, node)))
            del scores[same + 1:], counts[same + 1:]
            for end in range(same + 1, len(node) + 1):
                size = len(node[end - 1].encode("utf-8", "replace"))
                best, count = scores[end - 1] + self.unknown * size, counts[end - 1] + size
                for start in range(max(0, end - longest), end):
                    score = pieces.get(node[start:end])
                    if score is not None:
                        score += scores[start]
                        if score > best or score == best and counts[start] + 1 < count:
                            best, count = score, counts[start] + 1
                scores.append(best)
                counts.append(count)
            path = node
            self[word] = counts[-1]

    def count(self, texts: Iterable[str | None]) -> list[int]:
        """Tokens of each text; 0 for null and blank texts."""
        if len(self) > WORDS_REMEMBERED:
            self.clear()
        split = [(t or "").split() for t in texts]
        self.learn({w for words in split for w in words}.difference(self))
        return [sum(map(self.__getitem__, words)) for words in split]


def with_token_counts(docs: DataFrame, pieces: Mapping[str, float]) -> DataFrame:
    """Add the BIGINT column ``n_tokens`` for each row's whole ``text``.
    ``pieces`` goes to every executor: it is a vocabulary, not data."""
    shared = docs.sparkSession.sparkContext.broadcast(dict(pieces))

    @F.pandas_udf("long")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TrieCounter(shared.value)
        for texts in batches:
            yield pd.Series(counter.count(texts), dtype="int64")

    return docs.withColumn("n_tokens", counts("text"))


def token_counts_from_tables(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token count of every document in ``folder``.  ``tokenizers`` is the
    folder of vocabulary files, by default ``$TOKENIZER_DIR``."""
    pieces = load_pieces(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return with_token_counts(docs, pieces).drop("text")
