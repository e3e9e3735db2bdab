"""Load public tokenizer vocabularies and split text at boundaries that preserve tokenization.

Vocabularies are read on the driver and serialized with the tasks, so executors do not need a copy
of the file.
"""

import base64
import json
import os
import string
import unicodedata
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from skerry.llm.texts import (
    byte_flags,
    strings_from_buffers,
    string_start_mask,
    get_string_buffers,
)

# Pre-tokenization patterns for byte-level BPE and for BPE with end-of-word suffixes.
BYTE_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_WHITESPACE = " \t\r\n"

# ASCII punctuation, excluding characters used in special tokens.
_SPLIT_PUNCTUATION = "".join(
    char for char in string.punctuation if char not in "<>|[]/_"
)

# Tokenizer pipeline steps that never depend on context across a chunk boundary.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
_BYTE_MAPPING = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False}
_WORD_LEVEL = {"pattern": {"Regex": WORD_SPLIT}, "behavior": "Removed", "invert": True}
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path to ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a tiktoken rank file into a mapping from token bytes to rank."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def read_encoding(path: str) -> tiktoken.Encoding:
    """Load a byte-level BPE encoding from a tiktoken rank file."""
    ranks = read_ranks(path)
    return tiktoken.Encoding(
        path, pat_str=BYTE_SPLIT, mergeable_ranks=ranks, special_tokens={}
    )


def read_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer from a JSON file with truncation and padding disabled."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly where whitespace starts and where punctuation follows a letter."""
    data, offsets = get_string_buffers(texts)
    is_space_start = byte_flags(data, _WHITESPACE.__contains__) & ~_previous_byte_flags(
        data, str.isspace
    )
    is_punct_start = byte_flags(
        data, _SPLIT_PUNCTUATION.__contains__
    ) & _previous_byte_flags(data, _normalises_to_letter)
    starts = np.flatnonzero(
        is_space_start | is_punct_start | string_start_mask(offsets)
    )
    return strings_from_buffers(data, starts), np.searchsorted(starts, offsets)


def encodes_chunks_independently(tokenizer: Tokenizer) -> bool:
    """Check whether encoding :func:`chunks` separately is known to match encoding the full text."""
    config = json.loads(tokenizer.to_str())
    pre_tokenizers = _steps(config["pre_tokenizer"], "pretokenizers")
    return (
        all(
            step in _LOCAL_NORMALIZERS
            for step in _steps(config["normalizer"], "normalizers")
        )
        and any(
            _matches_settings(step, _BYTE_LEVEL) or _matches_settings(step, _WORD_LEVEL)
            for step in pre_tokenizers[:1]
        )
        and all(_matches_settings(step, _BYTE_MAPPING) for step in pre_tokenizers[1:])
        and all(map(_is_single_chunk_token, config["added_tokens"]))
    )


def is_byte_level_bpe(tokenizer: Tokenizer) -> bool:
    """Check whether the tokenizer is plain byte-level BPE with no normalizer."""
    config = json.loads(tokenizer.to_str())
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        config["normalizer"] is None
        and _matches_settings(config["pre_tokenizer"] or {}, _BYTE_LEVEL)
        and config["model"]["type"] == "BPE"
        and not any(config["model"][option] for option in unsupported_options)
        and all(map(_is_single_chunk_token, config["added_tokens"]))
    )


def _previous_byte_flags(data: np.ndarray, predicate) -> np.ndarray:
    return np.roll(byte_flags(data, predicate), 1)


def _normalises_to_letter(character: str) -> bool:
    """Match letters unless normalising adds a combining mark, which joins following punctuation."""
    return (
        character.isalpha()
        and unicodedata.normalize("NFC", character).lower().isalpha()
    )


def _is_single_chunk_token(added: dict) -> bool:
    is_context_sensitive = added["lstrip"] or added["rstrip"] or added["single_word"]
    return not is_context_sensitive and set(added["content"]).isdisjoint(
        _WHITESPACE + _SPLIT_PUNCTUATION
    )


def _steps(step: dict | None, sequence_key: str) -> list[dict]:
    return step.get(sequence_key, [step]) if step else []


def _matches_settings(step: dict, settings: dict) -> bool:
    return all(step.get(name) == value for name, value in settings.items())
