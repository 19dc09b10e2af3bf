"""Forward-filtering backward-sampling (FFBS) over a SentencePiece segmentation lattice.

A text's lattice has one edge per piece occurrence. It splits into independent *chunks* wherever no
piece contains a pair of adjacent bytes, such as at a word boundary. The forward pass is vectorized
over a batch's distinct chunks, one byte position at a time. The backward pass then samples a
separate path for each occurrence of a chunk.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
from sentencepiece import SentencePieceProcessor

from degreewatch.llm.hashing import GOLDEN_RATIO_64, mix
from degreewatch.llm.ragged import Ragged, ranges

# Longer chunks, such as a long run of dashes, get a forced piece boundary after this many bytes.
MAX_CHUNK_BYTES = 1024

_SPACE_MARK = "\u2581"
_DEAD, _ROOT = 0, 1
# Log-weight penalty relative to the least likely piece, so fallback bytes never win over a piece.
_FALLBACK_PENALTY = 50.0


@dataclass(frozen=True)
class Vocabulary:
    """The surface bytes, log probability and byte-fallback flag of each piece, indexed by id."""

    surfaces: list[bytes]
    log_probabilities: np.ndarray
    is_fallback: np.ndarray

    @classmethod
    def load(cls, model_file: str) -> Self:
        """Load a SentencePiece model. Byte fallback is required for lossless decoding.

        Unigram scores are already log probabilities. BPE scores are negated merge ranks, which are
        converted to probabilities using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=model_file)
        ids = list(range(len(model)))
        is_fallback = np.array(model.is_byte(ids))
        scores = np.array(model.get_score(ids))
        if is_fallback.sum() != 256:
            raise ValueError(f"{model_file} has no byte fallback")
        if np.all(scores == scores.round()):
            zipf = 1 / (1 + np.minimum(-scores, len(ids)))
            scores = np.log(zipf / zipf[~is_fallback].sum())
        return cls(
            [_piece_to_bytes(model, piece_id) for piece_id in ids], scores, is_fallback
        )

    def spell(self, pieces: Ragged) -> Ragged:
        """Decode rows of piece ids to bytes, skipping control pieces and out-of-vocabulary ids."""
        in_vocab = (pieces.values >= 0) & (pieces.values < len(self.surfaces))
        decoded = self._surfaces.take(
            np.where(in_vocab, pieces.values, len(self.surfaces))
        )
        return Ragged(decoded.values, decoded.offsets[pieces.offsets])

    @cached_property
    def _surfaces(self) -> Ragged:
        lengths = np.array([*map(len, self.surfaces), 0])
        return Ragged.of_lengths(
            np.frombuffer(b"".join(self.surfaces), np.uint8), lengths
        )


def _piece_to_bytes(model: SentencePieceProcessor, piece_id: int) -> bytes:
    piece = model.id_to_piece(piece_id)
    if model.is_byte(piece_id):
        return bytes([int(piece[1:-1], 16)])
    if (
        model.is_control(piece_id)
        or model.is_unknown(piece_id)
        or model.is_unused(piece_id)
    ):
        return b""
    return piece.replace(_SPACE_MARK, " ").encode()


class Lattice:
    """Samples segmentations in proportion to their probability raised to the power ``alpha``.

    Byte fallback is used only for input that no regular piece can encode.
    """

    def __init__(self, vocabulary: Vocabulary, alpha: float) -> None:
        weights = alpha * vocabulary.log_probabilities
        weights[vocabulary.is_fallback] = weights.min() - _FALLBACK_PENALTY
        nodes, piece_by_node = {b"": _ROOT}, {}
        for piece_id in np.argsort(weights).tolist():
            surface = vocabulary.surfaces[piece_id]
            for end in range(len(surface)):
                nodes.setdefault(surface[: end + 1], len(nodes) + 1)
            piece_by_node[nodes[surface]] = piece_id
        self._edges = np.array(
            [256 * nodes[path[:-1]] + path[-1] for path in nodes if path]
        )
        self._piece_of = np.full(len(nodes) + 1, -1, np.int32)
        self._piece_of[list(piece_by_node)] = list(piece_by_node.values())
        self._weight_of = np.where(
            self._piece_of >= 0, weights[self._piece_of], -np.inf
        )
        self._in_a_piece = np.zeros(1 << 16, bool)
        self._in_a_piece[
            [int.from_bytes(path[-2:]) for path in nodes if len(path) > 1]
        ] = True

    @cached_property
    def _trie(self) -> np.ndarray:
        """Transition table indexed by ``256 * node + byte``. Built per task because it is large."""
        trie = np.zeros(256 * len(self._piece_of), np.int32)
        trie[self._edges] = np.arange(len(self._edges)) + _ROOT + 1
        return trie

    def sample(self, texts: Ragged, seeds: np.ndarray) -> Ragged:
        """Sample piece ids for each text. Results depend on the text and seed, not on the batch."""
        chunks = self._stretches(texts)
        longest_first = np.argsort(-chunks.lengths.astype(np.int16), kind="stable")
        encoded = chunks.to_binary().take(longest_first).dictionary_encode()
        steps = self._filter_forward(Ragged.of_binary(encoded.dictionary))

        starts = chunks.offsets[longest_first]
        lengths = chunks.lengths[longest_first]
        counters = texts.spread(
            seeds - texts.offsets[:-1].astype(np.uint64) * GOLDEN_RATIO_64
        )
        chunk_ids = encoded.indices.to_numpy()
        remaining_bytes = lengths.copy()
        piece_ending_at = np.full(len(texts.values), -1, np.int32)
        for step, n_active in reversed(list(enumerate(_count_longer_than(lengths)))):
            nodes, cdf = steps.pop()
            to_sample = np.flatnonzero(remaining_bytes[:n_active] == step + 1)
            ends = starts[to_sample] + step
            columns = chunk_ids[to_sample]
            uniform = (
                mix(counters[ends] + ends.astype(np.uint64) * GOLDEN_RATIO_64) >> 40
            ) / (1 << 24)
            edge_indices = (
                cdf.take(columns, axis=1) <= uniform.astype(np.float32)
            ).sum(axis=0)
            piece_ending_at[ends] = self._piece_of[nodes[edge_indices, columns]]
            remaining_bytes[to_sample] -= edge_indices + 1
        return Ragged(piece_ending_at, texts.offsets).where(piece_ending_at >= 0)

    def _stretches(self, texts: Ragged) -> Ragged:
        data = texts.values
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._in_a_piece[
            (data[:-1].astype(np.uint16) << 8) | data[1:]
        ]
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        n_parts = -(-np.diff(boundaries) // MAX_CHUNK_BYTES)
        starts = np.repeat(boundaries[:-1], n_parts) + MAX_CHUNK_BYTES * ranges(
            0, n_parts
        )
        return Ragged(data, np.append(starts, len(data)))

    def _filter_forward(self, chunks: Ragged) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the edges ending at each byte position and their cumulative probabilities.

        Both arrays have one row per edge length and one column per chunk reaching that position.
        Chunks must be sorted by descending length. ``log_mass`` is the log of the total weight of
        all paths leading to an edge.
        """
        nodes = np.empty((0, len(chunks)), np.int32)
        log_mass = np.zeros((1, len(chunks)))
        steps = []
        for step, n_active in enumerate(_count_longer_than(chunks.lengths)):
            byte = chunks.values[chunks.offsets[:n_active] + step]
            nodes = np.vstack([np.full(n_active, _ROOT, np.int32), nodes[:, :n_active]])
            nodes = self._trie.take(256 * nodes + byte)
            nodes = nodes[: np.flatnonzero((nodes != _DEAD).any(axis=1))[-1] + 1]
            log_mass = log_mass[: len(nodes), :n_active]
            path_scores = log_mass + self._weight_of.take(nodes)
            max_score = path_scores.max(axis=0)
            cumulative = np.exp((path_scores - max_score).astype(np.float32)).cumsum(
                axis=0
            )
            log_mass = np.vstack([max_score + np.log(cumulative[-1]), log_mass])
            steps.append((nodes, cumulative / cumulative[-1]))
        return steps


def _count_longer_than(lengths: np.ndarray) -> list[int]:
    """Count the lengths greater than ``i`` for each ``i`` in ``range(max(lengths))``."""
    return (len(lengths) - np.cumsum(np.bincount(lengths)))[:-1].tolist()
