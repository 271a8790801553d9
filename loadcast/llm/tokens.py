"""Token counts of a byte-level BPE vocabulary, without merging most words.

The vocabulary is proved once: every entry that encodes alone as one token is a
whole-token string. In a text, pre-tokens that are such strings count as one
without any merging; only the rest go through the merge rules, each distinct one
once per task as long as the task remembers it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from loadcast.llm.text import slices

# Pre-tokens of the byte-level scheme: contractions, words, numbers, symbols, white space.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
REMEMBERED = 500_000


class TokenCounter:
    """Counts tokens of texts as the tokenizer's own library would."""

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(map(regex.escape, sorted(added, key=len, reverse=True)))) if added else None
        self.whole = self.whole_tokens()
        self.known = dict.fromkeys(self.whole, 1)

    def whole_tokens(self) -> list[str]:
        """Vocabulary strings that are one pre-token and encode alone as one token."""
        ids = range(self.tokenizer.get_vocab_size(with_added_tokens=False))
        strings = [s for s in self.tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False)
                   if s and "�" not in s and PRE_TOKEN.fullmatch(s)]
        return [s for s, n in zip(strings, self.merged(strings)) if n == 1]

    def merged(self, strings: list[str]) -> Iterator[int]:
        return (len(e.ids) for e in self.tokenizer.encode_batch_fast(strings, add_special_tokens=False))

    def count(self, texts: list[str]) -> list[int]:
        """Number of tokens in each text; special strings inside a text are one token each."""
        if len(self.known) > len(self.whole) + REMEMBERED:
            self.known = dict.fromkeys(self.whole, 1)
        extra, pieces = [0] * len(texts), []
        for i, text in enumerate(texts):
            if self.special and self.special.search(text):
                parts = self.special.split(text)
                extra[i] = len(parts) - 1
                pieces.append([t for part in parts for t in PRE_TOKEN.findall(part)])
            else:
                pieces.append(PRE_TOKEN.findall(text))
        rest = list(set().union(*pieces).difference(self.known))
        self.known.update(zip(rest, self.merged(rest)))
        return [n + sum(map(self.known.__getitem__, piece)) for n, piece in zip(extra, pieces)]


@cache
def _counter(name: str) -> TokenCounter:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks are the parallelism
    with open(SparkFiles.get(name), encoding="utf-8") as file:
        return TokenCounter(file.read())


def count_tokens(documents: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every text, and whether it exceeds ``limit`` tokens.

    ``tokenizer_path`` is a tokenizer file in JSON form with byte-level
    pre-tokens; Spark sends it to the workers. A null text counts as empty.
    """
    documents.sparkSession.sparkContext.addFile(tokenizer_path)
    name = tokenizer_path.rstrip("/").rsplit("/", 1)[-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text")):
            texts = [t or "" for t in part.column("text").to_pylist()]
            counts = np.array(_counter(name).count(texts), dtype=np.int64)
            yield pa.record_batch([part.column("doc_id"), pa.array([len(t.encode()) for t in texts], pa.int64()),
                                   pa.array(counts), pa.array(counts > limit)], names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
