"""Compute exact token counts for every prefix of a text using dynamic programming.

Truncating a text changes its final tokens, so prefix counts cannot be read from the offsets of a
single encoding. However, a token sequence is the BPE encoding of its bytes if and only if the same
holds for every adjacent pair. Each prefix therefore has exactly one valid last token: the one that
can follow the last token of the preceding prefix, giving ``count[end] = count[start] + 1``.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from tokenizers import Tokenizer

from skerry.llm.texts import (
    SLICE_BYTES,
    IndexedTexts,
    clean_text,
    index_words,
    map_text_partitions,
    get_string_buffers,
    slice_by_bytes,
    expand_words,
)
from skerry.llm.vocabularies import chunks, is_byte_level_bpe, read_tokenizer

# When truncated after the first letter, these split into two words: an apostrophe and a letter.
_LONG_CONTRACTIONS = ("'re", "'ve", "'ll")


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    budgets: Sequence[int] = (),
    keep_prefixes: bool = False,
) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens, fitting_chars)`` for every row, without a shuffle.

    ``fitting_chars[i]`` is the length in code points of the longest prefix that encodes to at most
    ``budgets[i]`` tokens. ``keep_prefixes`` adds ``prefix_tokens``, whose element ``n`` is the
    token count of the first ``n`` code points, so downstream queries do not need a tokenizer.

    Counts match the ``tokenizers`` library for a byte-level BPE file; a special token's literal
    string counts as that token. Null text is treated as empty and has no tokens. Texts are never
    truncated, and duplicate rows and rows with null ids are preserved.
    """
    tokenizer = read_tokenizer(tokenizer_path)
    if not is_byte_level_bpe(tokenizer):
        raise ValueError(f"{tokenizer_path} is not a plain byte-level BPE tokenizer")
    if min(budgets, default=0) < 0:
        raise ValueError("a token budget cannot be negative")
    schema = "n_tokens bigint, fitting_chars array<bigint>"
    if keep_prefixes:
        schema += ", prefix_tokens array<int>"
    counts = map_text_partitions(
        partial(_compute_token_stats, tokenizer, list(budgets)), "text", schema
    ).alias("counts")
    n_bytes = octet_length(clean_text("text")).cast("bigint").alias("n_bytes")
    return docs.select("doc_id", n_bytes, counts).select(
        "doc_id", "n_bytes", "counts.*"
    )


def _compute_token_stats(
    tokenizer: Tokenizer, budgets: list[int], texts: Iterable[pa.Array]
) -> Iterator[dict]:
    for batch_counts in prefix_counts(tokenizer, texts):
        yield {
            "n_tokens": [counts[-1] for counts in batch_counts],
            # A longer prefix may have fewer tokens, so take the last position within the budget.
            "fitting_chars": [
                [np.flatnonzero(counts <= budget)[-1] for budget in budgets]
                for counts in batch_counts
            ],
            "prefix_tokens": batch_counts,
        }


def prefix_counts(
    tokenizer: Tokenizer, batches: Iterable[pa.Array]
) -> Iterator[list[np.ndarray]]:
    """Yield each text's token counts after 0, 1, 2, ... code points, one batch slice at a time."""
    for distinct_chunks, slices in index_words(batches, chunks):
        order = pc.sort_indices(distinct_chunks).to_numpy()
        deltas, offsets = _token_count_deltas(
            PrefixCounter(tokenizer), distinct_chunks.take(order)
        )
        ranks = np.argsort(order)
        for codes, bounds in slices:
            text_deltas, bounds = expand_words(
                IndexedTexts(ranks[codes], bounds), deltas, offsets
            )
            cumulative = np.zeros(len(text_deltas) + 1, np.int32)
            np.cumsum(text_deltas, out=cumulative[1:])
            yield [
                cumulative[start : end + 1] - cumulative[start]
                for start, end in pairwise(bounds)
            ]


def _token_count_deltas(
    counter: "PrefixCounter", distinct_chunks: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count delta at each code point of each chunk, and the chunk offsets."""
    data, offsets = get_string_buffers(distinct_chunks)
    strings = chain.from_iterable(
        part.to_pylist() for part in slice_by_bytes(distinct_chunks, SLICE_BYTES)
    )
    counts = np.fromiter(
        chain.from_iterable(map(counter.of_chunk, strings)), np.int32, len(data)
    )
    character_starts = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    counts = counts[character_starts[1:] - 1]
    offsets = np.searchsorted(character_starts, offsets)
    deltas = np.diff(counts, prepend=np.int32(0))
    deltas[offsets[:-1]] = counts[offsets[:-1]]
    return deltas, offsets


class PrefixCounter:
    """Prefix token counter. Reuses the previous word's DP table, so sorted input is fastest."""

    def __init__(self, tokenizer: Tokenizer):
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._merge = tokenizer.model.tokenize
        self._tokens = set(tokenizer.get_vocab(with_added_tokens=False))
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        longest_first = map(re.escape, sorted(added_tokens, key=len, reverse=True))
        self._special = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self._verdicts: dict[tuple[str, str], bool] = {}
        self._word = ""
        self._last = [""]
        self._counts = [0]

    def of_chunk(self, chunk: str) -> list[int]:
        """Return the token count after each byte of ``chunk``."""
        *segments, tail = self._special.split(chunk)
        if not segments:
            return self._of_ordinary(tail)
        counts = [0]
        for text, special_token in zip(segments[::2], segments[1::2]):
            base_count = counts[-1]
            # An incomplete special token is tokenized as ordinary text.
            counts += [
                base_count + count for count in self._of_ordinary(text + special_token)
            ]
            counts[-1] = counts[-1 - len(special_token.encode())] + 1
        return counts[1:] + [counts[-1] + count for count in self._of_ordinary(tail)]

    def _of_ordinary(self, text: str) -> list[int]:
        words = self._split(text)
        if len(words) == 1:
            return self._of_word(words[0][0])
        counts, word_offsets = [0], []
        for word, (start, _) in words:
            base_count = counts[-1]
            word_offsets.append((start, len(counts) - 1, base_count))
            counts += [base_count + count for count in self._of_word(word)]
        # The last character of a whitespace run joins the next word only if more text follows.
        for (prev_start, n_bytes, base_count), (start, *_) in pairwise(word_offsets):
            if (
                text[start].isspace()
                and len(run := self._split(text[prev_start : start + 1])) == 1
            ):
                run_counts = self._of_word(run[0][0])
                counts[n_bytes + len(run_counts)] = base_count + run_counts[-1]
        return counts[1:]

    def _of_word(self, word: str) -> list[int]:
        """Return prefix token counts for a pre-tokenized word with one symbol per byte."""
        last_tokens = self._last
        counts = self._counts
        pair_cache = self._verdicts
        n_reusable = 1
        for symbol, prev_symbol in zip(word, self._word):
            if symbol != prev_symbol:
                break
            n_reusable += 1
        del last_tokens[n_reusable:], counts[n_reusable:]
        self._word = word
        for end in range(n_reusable, len(word) + 1):
            for start in range(end - 1, -1, -1):
                pair = last_tokens[start], word[start:end]
                if (is_valid := pair_cache.get(pair)) or (
                    is_valid is None and self._judge(pair)
                ):
                    break
            last_tokens.append(pair[1])
            counts.append(counts[start] + 1)
        return [1, 2, counts[3]] if word in _LONG_CONTRACTIONS else counts[1:]

    def _judge(self, pair: tuple[str, str]) -> bool:
        """Check whether BPE encodes the joined pair as the same tokens. The first may be empty."""
        if pair[1] not in self._tokens:
            return False
        merged = [token.value for token in self._merge("".join(pair))]
        self._verdicts[pair] = merged == list(filter(None, pair))
        return self._verdicts[pair]
