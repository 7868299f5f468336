"""Token counts of whole texts under a unigram vocabulary.

A unigram tokenizer cuts each word into the pieces with the highest total
score. The best score of a prefix does not depend on what follows, so each
task walks its distinct words as a trie: sorted, every word takes over the
scores of the prefix it shares with the one before. Finished words keep their
token count, and a text's count is the sum over its words.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from sentencepiece import SentencePieceProcessor

from gridgap.llm import tables

VOCABULARY_FILE = "piece_bpe_32k.model"
WORD_START = "▁"
# Words a task remembers before it starts afresh; bounds its memory.
REMEMBERED_WORDS = 1_000_000


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def zipf_scores(pieces: Iterable[str]) -> dict[str, float]:
    """Log-probabilities of pieces listed from the most to the least frequent, by Zipf's law."""
    ranked = list(dict.fromkeys(pieces))
    total = math.log(sum(1 / rank for rank in range(1, len(ranked) + 1))) if ranked else 0.0
    return {piece: -math.log(rank) - total for rank, piece in enumerate(ranked, 1)}


def vocabulary_scores(path: str) -> dict[str, float]:
    """Scores of a vocabulary file's ordinary pieces; the file lists merges in order of frequency."""
    model = SentencePieceProcessor(model_file=path)
    ordinary = (i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    return zipf_scores(model.id_to_piece(i) for i in ordinary)


class TrieCounter(dict):
    """Token counts by word. Missing words are added in sorted order by `add`."""

    def __init__(self, scores: dict[str, float]):
        super().__init__()
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        # A character no piece covers costs one token per UTF-8 byte, each below every piece.
        self.byte_score = min(scores.values(), default=0.0) - 10.0

    def add(self, words: Iterable[str]) -> None:
        scores, longest = self.scores, self.longest
        path, best, tokens = "", [0.0], [0]
        for word in sorted(words):
            marked = WORD_START + word
            shared = len(os.path.commonprefix((path, marked)))
            del best[shared + 1 :], tokens[shared + 1 :]
            for end in range(shared + 1, len(marked) + 1):
                width = len(marked[end - 1].encode("utf-8", "replace"))
                top, count = best[-1] + width * self.byte_score, tokens[-1] + width
                for start in range(max(0, end - longest), end):
                    score = scores.get(marked[start:end])
                    if score is not None:
                        score += best[start]
                        if score > top or (score == top and tokens[start] + 1 < count):
                            top, count = score, tokens[start] + 1
                best.append(top)
                tokens.append(count)
            self[word] = tokens[-1]
            path = marked

    def count(self, texts: Iterable[str | None]) -> list[tuple[int, int]]:
        """(words, tokens) of each text."""
        split = [(text or "").split() for text in texts]
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        self.add({word for words in split for word in words if word not in self})
        return [(len(words), sum(map(self.__getitem__, words))) for words in split]


@lru_cache(maxsize=2)
def _counter(file_name: str) -> TrieCounter:
    return TrieCounter(vocabulary_scores(SparkFiles.get(file_name)))


def count_tokens(docs: DataFrame, text_col: str = "text", vocabulary_path: str | None = None) -> DataFrame:
    """Add n_words and n_tokens of each whole text; NULL and empty texts have none.

    Words lie between white space and start with a mark of their own. Equal
    scores take the cut with fewer tokens. Columns of those names are replaced.
    """
    path = vocabulary_path or default_vocabulary()
    docs.sparkSession.sparkContext.addFile(path)
    file_name = os.path.basename(path)

    @pandas_udf("struct<n_words:long,n_tokens:long>")
    def counts(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = _counter(file_name)
        for batch in texts:
            yield pd.DataFrame(counter.count(batch), columns=["n_words", "n_tokens"])

    kept = [c for c in docs.columns if c not in ("n_words", "n_tokens")]
    counted = docs.select(*kept, counts.asNondeterministic()(F.col(text_col)).alias("_counts"))
    return counted.select(*kept, "_counts.n_words", "_counts.n_tokens")


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words and tokens of every document."""
    return count_tokens(tables.documents(spark, base_dir)).select("doc_id", "n_words", "n_tokens")
