"""Encode batches of text as token ids, tokenizing each distinct word roughly once."""

from collections.abc import Iterable, Iterator
from itertools import chain, pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from skerry.llm.texts import (
    IndexedTexts,
    lengths_to_bounds,
    index_words,
    get_string_buffers,
    slice_by_bytes,
    expand_words,
)
from skerry.llm.vocabularies import chunks, encodes_chunks_independently

TOKEN_ID = np.dtype("<u4")

# Tokenizer call overhead exceeds the per-word cost, so batch plain words into lines of this size.
_LINE_BYTES = 1024


class Encoder:
    """Produces the same ids as the wrapped tokenizer, without adding special tokens."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._by_chunk = encodes_chunks_independently(tokenizer)

    def encode(self, batches: Iterable[pa.Array]) -> Iterator[np.ndarray]:
        """Return an iterator with one array of token ids per text."""
        if not self._by_chunk:
            return (self._of_text(text.as_py()) for texts in batches for text in texts)
        return chain.from_iterable(
            starmap(self._of_indexed, index_words(batches, chunks))
        )

    def _of_indexed(
        self, distinct_chunks: pa.Array, batches: Iterable[IndexedTexts]
    ) -> Iterator[np.ndarray]:
        is_word = np.asarray(pc.match_substring_regex(distinct_chunks, r"^ \pL+$"))
        encoded_lines = map(
            self._of_line, slice_by_bytes(distinct_chunks.filter(is_word), _LINE_BYTES)
        )
        ids, lengths = map(
            np.concatenate,
            zip(self._of_each(distinct_chunks.filter(~is_word)), *encoded_lines),
        )
        offsets = lengths_to_bounds(lengths)
        code_to_position = np.argsort(np.argsort(is_word, kind="stable"))
        for codes, bounds in batches:
            tokens, bounds = expand_words(
                IndexedTexts(code_to_position[codes], bounds), ids, offsets
            )
            yield from (tokens[start:end] for start, end in pairwise(bounds))

    def _of_line(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``words`` in one call; fall back to :meth:`_of_each` on a word count mismatch."""
        line = get_string_buffers(words)[0].tobytes().decode()
        encoding = self._tokenizer.encode(line, add_special_tokens=False)
        lengths = np.bincount(encoding.word_ids)
        if len(lengths) != len(words):
            return self._of_each(words)
        return np.array(encoding.ids, TOKEN_ID), lengths

    def _of_each(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode each string separately and return the concatenated ids and per-string counts."""
        ids = [self._of_text(string) for string in strings.to_pylist()]
        return np.concatenate([np.empty(0, TOKEN_ID), *ids]), np.fromiter(
            map(len, ids), np.int64
        )

    def _of_text(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_ID
        )
