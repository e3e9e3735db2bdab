"""Working on Arrow batches of texts inside a task.

A batch holds far fewer distinct words than words. The operators therefore do their costly work
once per distinct word and spread the outcome over the texts with array operations.
"""

import unicodedata
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import chain, islice, pairwise
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2**20
"""How much text is expanded into per-byte or per-word arrays at once. No text is ever split."""

SLICES_PER_INDEX = 40
"""How many slices share one list of distinct words, where each word costs much."""

Fields = Mapping[str, Any]

Splitter = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]
"""Gives the words of some texts, and the bounds of each text among them."""


class IndexedTexts(NamedTuple):
    """Consecutive texts as word numbers: text ``i`` is ``codes[bounds[i]:bounds[i + 1]]``."""

    codes: np.ndarray
    bounds: np.ndarray


def clean_text(text: Column | str) -> Column:
    """The text as valid UTF-8; null becomes the empty text."""
    return coalesce(make_valid_utf8(text), lit(""))


def map_text_batches(
    work: Callable[[pa.Array], Iterable[Fields]], text: str, fields: str
) -> Column:
    """A struct column of ``fields``, computed from the :func:`clean_text` of every row.

    ``work`` takes a batch of texts and yields the fields for consecutive stretches of it.
    """
    return map_text_partitions(
        lambda batches: chain.from_iterable(map(work, batches)), text, fields
    )


def map_text_partitions(
    work: Callable[[Iterator[pa.Array]], Iterable[Fields]], text: str, fields: str
) -> Column:
    """:func:`per_text` for ``work`` that takes all the batches of a task, one after another."""
    struct = StructType.fromDDL(fields)
    schema = to_arrow_schema(struct)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in work(batches):
            yield pa.record_batch(columns, schema=schema).to_struct_array()

    return arrow_udf(apply, struct)(clean_text(text))


def index_slices(
    texts: pa.Array, split: Splitter
) -> Iterator[tuple[pa.Array, IndexedTexts]]:
    """Slice by slice, the distinct words of the texts, and the texts as numbers of those words."""
    for part in slice_by_bytes(texts, SLICE_BYTES):
        words, bounds = split(part)
        encoded = pc.dictionary_encode(words)
        yield encoded.dictionary, IndexedTexts(encoded.indices.to_numpy(), bounds)


def index_words(
    batches: Iterable[pa.Array], split: Splitter, n_slices: int = SLICES_PER_INDEX
) -> Iterator[tuple[pa.Array, Iterator[IndexedTexts]]]:
    """:func:`index_slices` with one list of words for every ``n_slices``. No text is held on to."""
    indexed = chain.from_iterable(index_slices(texts, split) for texts in batches)
    for first in indexed:
        yield _merge_indexes(chain([first], islice(indexed, n_slices - 1)))


def letter_runs(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """A :data:`Splitter` whose words are runs of letters and combining marks, in any script."""
    return runs(texts, lambda character: unicodedata.category(character)[0] in "LM")


def runs(
    texts: pa.Array, belongs: Callable[[str], bool]
) -> tuple[pa.Array, np.ndarray]:
    """The longest runs of characters that pass ``belongs``, and each text's bounds among them."""
    data, offsets = get_string_buffers(texts)
    inside = byte_flags(data, belongs)
    opens = inside & (~np.roll(inside, 1) | string_start_mask(offsets))
    words = strings_from_buffers(data[inside], np.flatnonzero(opens[inside]))
    return words, np.searchsorted(np.flatnonzero(opens), offsets)


def byte_flags(data: np.ndarray, test: Callable[[str], bool]) -> np.ndarray:
    """For each byte of UTF-8 text, whether the character it belongs to passes ``test``."""
    table = bytes(byte < 0x80 and test(chr(byte)) for byte in range(256))
    flags = np.frombuffer(bytearray(data).translate(table), bool)
    at = np.flatnonzero(data >= 0x80)
    wide = data[at]
    codes, points = pd.factorize(
        np.frombuffer(wide.tobytes().decode().encode("utf-32-le"), "<u4")
    )
    passed = np.array([test(chr(point)) for point in points], bool)
    flags[at] = passed[codes][np.cumsum(wide >= 0xC0) - 1]
    return flags


def string_start_mask(offsets: np.ndarray) -> np.ndarray:
    """For each byte of the strings at ``offsets``, whether it opens a string."""
    flags = np.zeros(offsets[-1] + 1, bool)
    flags[offsets] = True
    return flags[:-1]


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null strings, end to end, and the offsets between them."""
    strings = strings.cast(pa.binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, strings.offset + len(strings) + 1)[
        strings.offset :
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_buffers(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The strings that begin at ``starts``, each running up to the next."""
    offsets = np.append(starts, len(data)).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(starts), pa.py_buffer(offsets), pa.py_buffer(data)
    )


def slice_by_bytes(strings: pa.Array, size: int) -> Iterator[pa.Array]:
    """Consecutive slices, each of under ``size`` bytes without its last string."""
    opens = np.flatnonzero(
        np.diff(get_string_buffers(strings)[1][:-1] // size, prepend=-1)
    )
    for start, end in pairwise([*opens, len(strings)]):
        yield strings[start:end]


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word that is the same in every task."""
    encoded = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return pd.util.hash_array(encoded, categorize=False)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """The bounds of stretches of the given lengths, laid end to end."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_words(
    words: IndexedTexts, values: np.ndarray, offsets: np.ndarray
) -> IndexedTexts:
    """Replace every word ``w`` by the sequence ``values[offsets[w]:offsets[w + 1]]``."""
    starts = offsets[words.codes]
    lengths = offsets[1:][words.codes] - starts
    placed = lengths_to_bounds(lengths)
    source = np.repeat(starts - placed[:-1], lengths) + np.arange(placed[-1])
    return IndexedTexts(values[source], placed[words.bounds])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each stretch of ``values``; 0 for an empty one."""
    totals = np.zeros(len(bounds) - 1, values.dtype)
    filled = np.flatnonzero(np.diff(bounds))
    totals[filled] = np.add.reduceat(values, bounds[filled])
    return totals


def _merge_indexes(
    indexed: Iterable[tuple[pa.Array, IndexedTexts]],
) -> tuple[pa.Array, Iterator[IndexedTexts]]:
    lists, parts = [], []
    for distinct, (codes, bounds) in indexed:
        lists.append(distinct)
        parts.append(
            IndexedTexts(codes.astype(np.min_scalar_type(len(distinct))), bounds)
        )
    starts = lengths_to_bounds([len(distinct) for distinct in lists])
    merged = pc.dictionary_encode(pa.chunked_array(lists, pa.string())).combine_chunks()
    # Arrow would keep the hash table's memory for itself, and the work on the words needs it.
    lists.clear()
    pa.default_memory_pool().release_unused()
    numbers = merged.indices.to_numpy()
    renumbered = (
        IndexedTexts(numbers[at:][codes], bounds)
        for at, (codes, bounds) in zip(starts, parts)
    )
    return merged.dictionary, renumbered
