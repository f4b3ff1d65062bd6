"""Token counts of texts under a byte-level BPE tokenizer, without producing identifiers.

A text is cut into words by the tokenizer's own pattern. In each word, adjacent pairs of symbols
wait in a heap by merge rank while the symbols form a linked list; the pair of lowest rank is
merged again and again. Every merge removes one symbol, so the count is the word's bytes less
its merges. The pattern always cuts before a space that a visible character follows, so counts
are remembered, within a process, for whole stretches between such spaces.

Special tokens written out in a text count as one token each, as the tokenizer's own library
reads them by default. Nothing is added, cut or padded.
"""

from __future__ import annotations

import heapq
import json
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from temblor.llm.remembered import Remembered

# The published splitting rule of byte-level BPE tokenizers: English contractions, then letters,
# digits or other signs with one leading space, then white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_loaded: dict[str, TokenCounter] = {}


def byte_signs() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: printable Latin-1
    characters for themselves, the other bytes in order from code point 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class TokenCounter:
    """Counts tokens by one tokenizer's definition."""

    def __init__(self, definition: str):
        import regex

        spec = json.loads(definition)
        model, split = spec["model"], spec["pre_tokenizer"] or {}
        if model["type"] != "BPE" or split.get("type") != "ByteLevel" or spec["normalizer"] \
                or split.get("add_prefix_space") or not split.get("use_regex", True) \
                or model.get("ignore_merges"):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        self.vocab = model["vocab"]
        self.byte_ids = [self.vocab[c] for c in byte_signs()]
        self.merges = {}
        for rank, pair in enumerate(model["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[self.vocab[a], self.vocab[b]] = rank, self.vocab[a + b]
        self.after_space = Remembered(lambda stretch: self.pattern_count(" " + stretch))
        self.word_counts = Remembered(self.merged_length)
        self.words = regex.compile(SPLIT).findall
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.blank_after_space = re.compile(r" (?:\s|\Z)").search
        self.spaces = re.compile(r" (?=\S)").split
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None

    def pattern_count(self, text: str) -> int:
        """Tokens of a text without special tokens, word by word."""
        return sum(map(self.word_counts.__getitem__, self.words(text)))

    def merged_length(self, word: str) -> int:
        """A word's symbols after merging, lowest rank first, from left to right among equals."""
        ids = self.byte_ids
        symbols = [ids[b] for b in word.encode()]
        left = count = len(symbols)
        after = list(range(1, left + 1))
        before = list(range(-1, left - 1))
        merges = self.merges
        heap = [(found[0], i, pair[0], pair[1], found[1])
                for i, pair in enumerate(zip(symbols, symbols[1:]))
                if (found := merges.get(pair)) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, a, b, new = heapq.heappop(heap)
            j = after[i]
            # A pair whose symbols have changed since is out of date.
            if symbols[i] != a or j >= count or symbols[j] != b:
                continue
            symbols[i], symbols[j] = new, -1
            k = after[i] = after[j]
            left -= 1
            if k < count:
                before[k] = i
                if (found := merges.get((new, symbols[k]))) is not None:
                    heapq.heappush(heap, (found[0], i, new, symbols[k], found[1]))
            if (h := before[i]) >= 0 and (found := merges.get((symbols[h], new))) is not None:
                heapq.heappush(heap, (found[0], h, symbols[h], new, found[1]))
        return left

    def count(self, text: str | None) -> int:
        """Tokens of one text; none in a null or empty one."""
        if not text:
            return 0
        parts = self.special.split(text) if self.special else [text]
        count = len(parts) - 1
        for part in parts:
            first, *rest = self.spaces(part) if self.blank_after_space(part) else part.split(" ")
            count += self.pattern_count(first) + sum(map(self.after_space.__getitem__, rest))
        return count


def loaded(definition: str) -> TokenCounter:
    """The counter of a tokenizer definition, built once per process."""
    if definition not in _loaded:
        _loaded.clear()
        _loaded[definition] = TokenCounter(definition)
    return _loaded[definition]


def count_tokens(df: DataFrame, tokenizer_path: str, text_col: str = "text",
                 count_col: str = "n_tokens") -> DataFrame:
    """Add the token count of a text column as a long.

    ``tokenizer_path`` is a byte-level BPE definition in JSON, read where the job is planned and
    sent to the executors once. Null and empty texts count 0. A column that already has the name
    ``count_col`` is replaced; all others pass unchanged.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = df.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        counter = loaded(definition.value)
        return pd.Series([counter.count(t) for t in texts], dtype="int64")

    return df.withColumn(count_col, count(F.col(text_col)))
