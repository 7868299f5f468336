"""Byte-pair encoding of whole texts with a public tokenizer file, and decoding.

The whole words of the tokenizer's vocabulary are encoded once and compiled into
a lexicon that every task memory-maps. Other words are merged pair by pair in the
order of the tokenizer's merge list. Each task remembers words it has met, so the cost
follows distinct words, not text length.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from tokenizers import Tokenizer

from gridgap.llm import tables
from gridgap.llm.lexicon import Lexicon, compile_lexicon
from gridgap.llm.worker_memory import releasing
from gridgap.session import new_work_dir

TOKENIZER_FILE = "word_bpe_49k.json"
# Words a task remembers before it starts afresh; bounds its memory.
REMEMBERED_WORDS = 300_000
MERGED_WORDS = 100_000
# Words of more bytes than this are not remembered.
REMEMBERED_LENGTH = 100
# Rows whose results a task holds at once.
ROWS_PER_RESULT = 500
# Words with more characters than this are merged with a queue.
LONG_WORD = 48
ID_BITS = 20
ID_MASK = (1 << ID_BITS) - 1
NO_MERGE = 1 << 62
# The tokenizer's split pattern on lower-case text of Latin-1 characters.
LATIN_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zªµºß-öø-ÿ]+|[0-9²³¹¼-¾]|[^\sa-z0-9ªµºß-öø-ÿ²³¹¼-¾]+")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class WordEncoder:
    """Token ids of text pieces without ASCII white space, as the tokenizer file defines them."""

    def __init__(self, tokenizer_path: str, lexicon: Lexicon | None = None):
        with open(tokenizer_path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        self.vocabulary: dict[str, int] = model["vocab"]
        self.word_end: str = model["end_of_word_suffix"] or ""
        # Pair of ids -> its rank in the merge list and the merged id, in one comparable number.
        self.merges = {
            (self.vocabulary[left], self.vocabulary[right]): rank << ID_BITS | self.vocabulary[left + right]
            for rank, (left, right) in enumerate(model["merges"])
        }
        tokenizer = Tokenizer.from_file(tokenizer_path)
        self.normalizer, self.splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
        self.special = {t.content: id_ for id_, t in tokenizer.get_added_tokens_decoder().items()}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.lexicon = lexicon
        # The same word turns up with different punctuation.
        self.merge_once = lru_cache(maxsize=MERGED_WORDS)(self.merge)
        # The byte alphabet writes visible Latin-1 characters as themselves and numbers the others from 256 on.
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = (b for b in range(256) if b not in visible)
        self.alphabet = {b: chr(b) for b in visible} | {b: chr(256 + n) for n, b in enumerate(others)}

    def pieces(self, text: str) -> list[str]:
        """Normalised words of a text without white space, in the tokenizer's byte alphabet."""
        if text.isprintable() and (text.isascii() or max(text) <= "ÿ"):
            # What the general way gives, several times faster: such text is normalised once it is in lower case.
            return [p if p.isascii() else "".join(map(self.alphabet.__getitem__, p.encode())) for p in LATIN_PIECES.findall(text.lower())]
        return [piece for piece, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(text))]

    def whole_words(self) -> list[str]:
        """Words that the vocabulary lists as one token, in the tokenizer's byte alphabet."""
        if not self.word_end:
            return []
        return [word for token in self.vocabulary if token.endswith(self.word_end) and (word := token.removesuffix(self.word_end))]

    def merge(self, word: str) -> list[int]:
        """Merge a word's characters, always the earliest-listed pair first, the leftmost of equals."""
        symbols = list(word)
        symbols[-1] += self.word_end
        ids = [self.vocabulary[s] for s in symbols if s in self.vocabulary]
        if len(ids) > LONG_WORD:
            return self._merge_long(ids)
        merge_of = self.merges.get
        ranked = list(map(merge_of, zip(ids, ids[1:]), repeat(NO_MERGE)))
        while ranked and (first := min(ranked)) != NO_MERGE:
            at = ranked.index(first)
            merged = first & ID_MASK
            ids[at : at + 2] = (merged,)
            del ranked[at]
            if at:
                ranked[at - 1] = merge_of((ids[at - 1], merged), NO_MERGE)
            if at < len(ranked):
                ranked[at] = merge_of((merged, ids[at + 1]), NO_MERGE)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same merges from a queue, so a word's cost grows with n log n."""
        following = [*range(1, len(ids)), -1]
        before = [*range(-1, len(ids) - 1)]
        queue = []

        def offer(left: int) -> None:
            right = following[left]
            if right >= 0 and (merge := self.merges.get((ids[left], ids[right]))):
                heapq.heappush(queue, (merge >> ID_BITS, left, ids[left], ids[right], merge & ID_MASK))

        for at in range(len(ids)):
            offer(at)
        while queue:
            _, left, left_id, right_id, merged = heapq.heappop(queue)
            right = following[left]
            if right < 0 or ids[left] != left_id or ids[right] != right_id:
                continue
            ids[left], ids[right] = merged, -1
            following[left] = following[right]
            if following[left] >= 0:
                before[following[left]] = left
            offer(left)
            if before[left] >= 0:
                offer(before[left])
        return [id_ for id_ in ids if id_ >= 0]

    def encode(self, text: str) -> list[int]:
        if self.special_pattern and "<" in text:
            parts = self.special_pattern.split(text)
        else:
            parts = [text]
        ids = []
        for part in parts:
            if part in self.special:
                ids.append(self.special[part])
                continue
            for word in self.pieces(part):
                known = self.lexicon.find(word.encode()) if self.lexicon else None
                ids.extend(self.merge_once(word) if known is None else known)
        return ids


class _Remembered(dict):
    """Encoded words of one task, by their bytes."""

    def __init__(self, encoder: WordEncoder):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, word: bytes) -> bytes:
        found = self.encoder.encode(word.decode("utf-8", "replace"))
        ids = struct.pack(f"<{len(found)}I", *found)
        if len(word) <= REMEMBERED_LENGTH:
            self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text, as unsigned 32-bit integers."""
        ids = b"".join(map(self.__getitem__, (text or "").encode().split()))
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        return ids


@lru_cache(maxsize=1)  # a worker serves one job after another; an older job's words would only take memory
def _remembered(tokenizer_name: str, lexicon_name: str) -> _Remembered:
    return _Remembered(WordEncoder(SparkFiles.get(tokenizer_name), Lexicon(SparkFiles.get(lexicon_name))))


@lru_cache(maxsize=2)
def _token_texts(tokenizer_name: str) -> list[str]:
    tokenizer = Tokenizer.from_file(SparkFiles.get(tokenizer_name))
    return [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]


def _parts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The same rows in smaller parts, so results leave a task before the next ones are made."""
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_RESULT):
            yield batch.iloc[start : start + ROWS_PER_RESULT]


def _joined(ids: bytes | None, texts: list[str]) -> str:
    """Text of packed token ids; unknown ids are left out."""
    row = np.frombuffer(ids or b"", "<u4")
    return " ".join(map(texts.__getitem__, row[row < len(texts)].tolist()))


class BpeCodec:
    """Column functions `encode` (text to ids) and `decode` (ids to text).

    Ids travel as binary: unsigned 32-bit integers, little-endian. NULL text
    encodes as empty; ids outside the vocabulary are left out when decoding.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str | None = None):
        path = tokenizer_path or default_tokenizer()
        self.tokenizer_name = os.path.basename(path)
        encoder = WordEncoder(path)
        entries = {word.encode(): encoder.merge(word) for word in encoder.whole_words()}
        lexicon_path = new_work_dir(spark, "lexicon") + ".bin"
        self.lexicon_name = os.path.basename(lexicon_path)
        system, name = fs.FileSystem.from_uri(lexicon_path)
        with system.open_output_stream(name) as file:
            file.write(compile_lexicon(entries))
        # Spark copies both files to every executor, where tasks map them into memory.
        spark.sparkContext.addFile(path)
        spark.sparkContext.addFile(lexicon_path)

    def encode(self, text_col: str):
        tokenizer_name, lexicon_name = self.tokenizer_name, self.lexicon_name

        @pandas_udf("binary")
        @releasing
        def encoded(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            known = _remembered(tokenizer_name, lexicon_name)
            for part in _parts(texts):
                yield pd.Series([known.encode(text) for text in part], dtype="object")

        return encoded.asNondeterministic()(F.col(text_col))  # encoded once even when used twice

    def decode(self, ids_col: str):
        tokenizer_name = self.tokenizer_name

        @pandas_udf("string")
        @releasing
        def decoded(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
            texts = _token_texts(tokenizer_name)
            for batch in ids:
                yield pd.Series([_joined(row, texts) for row in batch], dtype="object")

        return decoded(F.col(ids_col))

    def round_trip(self, text_col: str):
        """Struct of a text's `ids` and the text `decoded` from them, in one pass through Python."""
        tokenizer_name, lexicon_name = self.tokenizer_name, self.lexicon_name

        @pandas_udf("ids binary, decoded string")
        @releasing
        def both(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            known, token_texts = _remembered(tokenizer_name, lexicon_name), _token_texts(tokenizer_name)
            for part in _parts(texts):
                ids = [known.encode(text) for text in part]
                yield pd.DataFrame({"ids": ids, "decoded": [_joined(row, token_texts) for row in ids]}, dtype="object")

        return both.asNondeterministic()(F.col(text_col))


def encode_documents(docs: DataFrame, text_col: str = "text", tokenizer_path: str | None = None) -> DataFrame:
    """Add `ids`, each whole text's token ids, and `decoded`, the text read back from them.

    Columns of those names are replaced.
    """
    codec = BpeCodec(docs.sparkSession, tokenizer_path)
    coded = docs.withColumn("_coded", codec.round_trip(text_col))
    return coded.withColumns({"ids": F.col("_coded.ids"), "decoded": F.col("_coded.decoded")}).drop("_coded")


def token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's token count and digests of its ids and of its decoded text."""
    return encode_documents(tables.documents(spark, base_dir).select("doc_id", "text")).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def add_token_ids(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents with their token ids, the text decoded from them and their token count added."""
    return encode_documents(docs).withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))
