"""Subword segmentation lattices and the forward-backward algorithm over them."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd

from skerry.llm.texts import lengths_to_bounds


@dataclass(frozen=True)
class Lattice:
    """A segmentation lattice with one state per position in each word and one arc per piece match.

    Arcs within a layer share no states, and each starts where arcs of earlier layers end.
    """

    first: np.ndarray
    last: np.ndarray
    source: np.ndarray
    target: np.ndarray
    piece: np.ndarray
    word: np.ndarray
    layers: list[slice]

    def log_likelihoods(self, weights: np.ndarray) -> np.ndarray:
        """Return each word's log probability, marginalised over all its segmentations.

        ``weights`` holds the arc log probabilities, optionally with one column per model.
        """
        return self._forward(weights)[self.last]

    def posteriors(self, weights: np.ndarray) -> np.ndarray:
        """Return the posterior probability that each arc is part of its word's segmentation."""
        forward = self._forward(weights)
        backward = self._sweep(
            weights, self.last, self.target, self.source, self.layers[::-1]
        )
        log_joint = forward[self.source] + weights + backward[self.target]
        return np.exp(log_joint - forward[self.last][self.word])

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        return self._sweep(weights, self.first, self.source, self.target, self.layers)

    def _sweep(self, weights, start_states, sources, targets, layers) -> np.ndarray:
        log_probs = np.full((self.last[-1] + 1, *weights.shape[1:]), -np.inf)
        log_probs[start_states] = 0
        for layer in layers:
            incoming = log_probs[sources[layer]] + weights[layer]
            log_probs[targets[layer]] = np.logaddexp(
                log_probs[targets[layer]], incoming
            )
        return log_probs


class PieceTrie:
    """A trie over a vocabulary of byte strings, which must include all 256 single bytes."""

    def __init__(self, pieces: Sequence[bytes]):
        if len({piece for piece in pieces if len(piece) == 1}) < 256:
            raise ValueError("the vocabulary must have a piece for every byte")
        transitions, terminal_nodes = {}, []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = transitions.setdefault(node * 256 + byte, len(transitions) + 1)
            terminal_nodes.append(node)
        self.n_pieces = len(pieces)
        self._steps = pd.Index(list(transitions))
        self._piece_at = np.full(len(transitions) + 1, -1)
        self._piece_at[terminal_nodes] = np.arange(len(pieces))
        self._piece_at[0] = -1

    def lattice(self, data: np.ndarray, lengths: np.ndarray) -> Lattice:
        """Build a lattice from the concatenated bytes of one or more non-empty words."""
        offsets = lengths_to_bounds(lengths)
        byte_to_word = np.repeat(np.arange(len(lengths)), lengths)
        start, size, piece = self._occurrences(data, offsets[1:][byte_to_word])
        end_in_word = start + size - offsets[byte_to_word[start]]
        order = np.argsort(
            end_in_word.astype(np.min_scalar_type(lengths.max())), kind="stable"
        )
        start = start[order]
        size = size[order]
        piece = piece[order]
        end_in_word = end_in_word[order]
        layer_starts = np.flatnonzero(
            np.diff(end_in_word, prepend=0) | np.diff(size, prepend=0)
        )
        first = offsets[:-1] + np.arange(len(lengths))
        word = byte_to_word[start]
        layers = [slice(*bounds) for bounds in pairwise([*layer_starts, len(order)])]
        source = start + word
        return Lattice(
            first, first + lengths, source, source + size, piece, word, layers
        )

    def _occurrences(self, data: np.ndarray, word_end: np.ndarray) -> list[np.ndarray]:
        """Return the start offset, size and id of every piece match in the words.

        The trie traversal is vectorised over all starting byte positions.
        """
        start = np.arange(len(data))
        node = np.zeros(len(data), np.int64)
        matches = []
        while len(start):
            size = len(matches) + 1
            node = self._steps.get_indexer(node * 256 + data[start + size - 1]) + 1
            piece = self._piece_at[node]
            match_idx = np.flatnonzero(piece >= 0)
            matches.append(
                (start[match_idx], np.full(len(match_idx), size), piece[match_idx])
            )
            active_idx = np.flatnonzero((node > 0) & (start + size < word_end[start]))
            start, node = start[active_idx], node[active_idx]
        return [np.concatenate(column) for column in zip(*matches)]
