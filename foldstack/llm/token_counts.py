"""Token counts by byte-pair merging on a heap and a linked list.

A word's symbols form a linked list; a heap holds its adjacent pairs by merge
rank.  Popping the lowest rank merges that pair and offers its new neighbours.
The count is the number of initial symbols less the merges made, so no token
identifiers are built.  The tokenizer file supplies the merges and its own text
rules (normalisation, splitting, byte alphabet).
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from foldstack.llm.texts import map_batches

# Control characters that Python counts as white space and the tokenizer does not.
_SEPARATORS = re.compile("[\x1c-\x1f]")


class TokenCounter(dict):
    """Counts tokens; remembers the count of at most ``limit`` text pieces."""

    def __init__(self, tokenizer_file: str, limit: int = 300_000):
        super().__init__()
        self.limit = limit
        library = Tokenizer.from_file(tokenizer_file)
        self.normalize = library.normalizer.normalize_str
        self.split = library.pre_tokenizer.pre_tokenize_str
        with open(tokenizer_file, encoding="utf-8") as file:
            content = json.load(file)
        model = content["model"]
        self.ids = model["vocab"]
        self.word_end = model.get("end_of_word_suffix") or ""
        self.merges = {}
        for rank, (left, right) in enumerate(model["merges"]):
            self.merges[self.ids[left], self.ids[right]] = rank, self.ids[left + right]
        marks = [re.escape(token["content"]) for token in content["added_tokens"]]
        self.marks = re.compile("|".join(marks)) if marks else None

    def merged_length(self, symbols: list[int]) -> int:
        """Symbols left when no adjacent pair can be merged any more."""
        size = len(symbols)
        after = list(range(1, size + 1))
        before = list(range(-1, size - 1))
        merges = self.merges
        heap = []
        for place in range(size - 1):
            pair = symbols[place], symbols[place + 1]
            if pair in merges:
                heap.append((merges[pair][0], place, *pair))
        heapify(heap)
        left_over = size
        while heap:
            _, place, left, right = heappop(heap)
            other = after[place]
            if symbols[place] != left or other >= size or symbols[other] != right:
                continue  # one of the two has been merged since
            symbols[place], symbols[other] = merges[left, right][1], -1
            left_over -= 1
            follower = after[place] = after[other]
            if follower < size:
                before[follower] = place
                pair = symbols[place], symbols[follower]
                if pair in merges:
                    heappush(heap, (merges[pair][0], place, *pair))
            leader = before[place]
            if leader >= 0:
                pair = symbols[leader], symbols[place]
                if pair in merges:
                    heappush(heap, (merges[pair][0], leader, *pair))
        return left_over

    def __missing__(self, piece: str) -> int:
        total = 0
        for word, _ in self.split(self.normalize(piece)):
            letters = [*word[:-1], word[-1] + self.word_end]
            total += self.merged_length([self.ids[x] for x in letters if x in self.ids])
        if len(self) >= self.limit:
            self.clear()
        if len(piece) <= 40:
            self[piece] = total
        return total

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; added tokens written in it count as one each."""
        if not text:
            return 0
        total, parts = 0, [text]
        if self.marks and self.marks.search(text):
            parts = self.marks.split(text)
            total = len(parts) - 1
        for part in parts:
            pieces = [part] if _SEPARATORS.search(part) else part.split()
            total += sum(map(self.__getitem__, pieces))
        return total


@lru_cache(maxsize=2)
def _counter(tokenizer_file: str) -> TokenCounter:
    return TokenCounter(tokenizer_file)


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 2048,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: identifier, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    One pass without a shuffle.  Null and empty texts count 0; repeated rows stay
    repeated; other columns are ignored, whatever their names.  Words are merged
    one at a time, so a very long text needs little more memory than itself.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer_file)
        for batch in batches:
            tokens = [counter.count(text.as_py()) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(tokens, pa.int64())],
                names=["id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("id"),
                       F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
                       F.col(text_col).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    counted = map_batches(rows, count, f"id {id_type}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens",
                          (F.col("n_tokens") > limit).alias("over_limit"))
