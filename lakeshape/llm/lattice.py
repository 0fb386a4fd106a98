"""A SentencePiece vocabulary trie, and the lattice of all segmentations of a batch of texts."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from lakeshape.llm.batches import to_binary_array, flatten_bytes, lengths_to_offsets

_SPACE_MARK = "▁"
_ZIPF_OFFSET = 10


class PieceTrie:
    """A trie over the UTF-8 bytes of a SentencePiece model's pieces. The model must have byte fallback.

    A segmentation's weight is the product of its piece probabilities, raised to the power ``alpha``. Unigram model
    scores are log probabilities. BPE models only have merge ranks, so their probabilities come from Zipf's law.
    """

    def __init__(self, model: bytes, alpha: float) -> None:
        processor = SentencePieceProcessor(model_proto=model)
        ids = range(len(processor))
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if not all(processor.is_byte(self.byte_ids.tolist())):
            raise ValueError(
                "The model must have byte fallback, so that it can spell every text"
            )
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        normal_ids = [
            i for i in ids if not any(is_special(i) for is_special in special_checks)
        ]
        piece_texts = {
            i: processor.id_to_piece(i).replace(_SPACE_MARK, " ") for i in normal_ids
        }
        piece_bytes = {i: text.encode() for i, text in piece_texts.items()}
        self._index(piece_bytes)
        piece_bytes |= {
            i: bytes([byte]) for byte, i in enumerate(self.byte_ids.tolist())
        }

        self.spellings = pa.array(
            [piece_bytes.get(i, b"") for i in ids], pa.large_binary()
        )
        self.lengths = pc.binary_length(self.spellings).to_numpy().astype(np.int32)
        self.is_character = np.array([len(piece_texts.get(i, "")) == 1 for i in ids])
        self.adds_space = processor.normalize("a").startswith(_SPACE_MARK)
        scores = np.array(processor.get_score(list(ids)))
        if np.array_equal(scores, scores.round()):
            zipf_weights = 1 / (np.arange(len(normal_ids)) + _ZIPF_OFFSET)
            scores[normal_ids] = np.log(zipf_weights / zipf_weights.sum())
        scores[self.byte_ids] = scores[normal_ids].min()
        self.log_weights = alpha * scores

    def _index(self, piece_bytes: dict[int, bytes]) -> None:
        """Build the trie and record the byte pairs that occur within a piece. State 0 is both root and dead state."""
        prefixes = sorted(
            {
                piece[:end]
                for piece in piece_bytes.values()
                for end in range(len(piece) + 1)
            }
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        self.trie = np.zeros((len(states), 256), np.min_scalar_type(len(states)))
        self.joins = np.zeros((256, 256), bool)
        for prefix in prefixes[1:]:
            self.trie[states[prefix[:-1]], prefix[-1]] = states[prefix]
            if len(prefix) > 1:
                self.joins[prefix[-2], prefix[-1]] = True
        self.piece_at = np.full(len(states), -1, np.int32)
        self.piece_at[[states[piece] for piece in piece_bytes.values()]] = list(
            piece_bytes
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes. Null lists, null ids and control ids produce no bytes."""
        data, offsets = flatten_bytes(self.spellings.take(ids.flatten()))
        ends = np.cumsum(pc.list_value_length(ids).fill_null(0).to_numpy())
        decoded = to_binary_array(data, offsets[np.append(0, ends)])
        if not self.adds_space:
            return decoded
        return pc.if_else(
            pc.starts_with(decoded, " "),
            pc.binary_replace_slice(decoded, 0, 1, ""),
            decoded,
        )


class SegmentationLattice:
    """All segmentations of a batch of texts, with each edge's exact probability given the preceding path.

    A piece can only span byte pairs that occur in the vocabulary, so texts split into independent chunks, mostly
    words. The possible continuations at a position depend only on the chunk's remaining suffix. The lattice thus has
    one node per distinct suffix, ordered by length, with node 0 as the terminal node. Positions are byte indexes
    into the concatenated texts, whose boundaries are in ``offsets``.
    """

    def __init__(self, pieces: PieceTrie, texts: pa.Array) -> None:
        data, self.offsets = flatten_bytes(texts)
        non_empty = np.diff(self.offsets) > 0
        if pieces.adds_space:
            data = np.insert(data, self.offsets[:-1][non_empty], ord(" "))
            self.offsets = self.offsets + np.append(0, np.cumsum(non_empty))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~pieces.joins.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[self.offsets] = True
        self._cuts = np.flatnonzero(is_boundary)
        self._text_of_chunk = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(self._cuts, self.offsets))
        )
        chunks = to_binary_array(data, self._cuts).dictionary_encode()
        self._chunk_nodes = self._number_rests(*flatten_bytes(chunks.dictionary))[
            chunks.indices.to_numpy()
        ]
        self._match(pieces)
        self._weigh(pieces)

    def _number_rests(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Create a node per distinct suffix, keyed by first byte and next node. Return each chunk's start node."""
        nodes = np.zeros(len(offsets) - 1, np.intp)
        chunks = np.arange(len(offsets) - 1)
        keys = [np.zeros(1, np.intp)]
        self._layers = [1]
        while len(chunks):
            positions = offsets[chunks + 1] - len(keys)
            unique_keys, inverse = np.unique(
                nodes[chunks] << 8 | data[positions], return_inverse=True
            )
            nodes[chunks] = self._layers[-1] + inverse
            self._layers.append(self._layers[-1] + len(unique_keys))
            keys.append(unique_keys)
            chunks = chunks[positions > offsets[chunks]]
        self._rests = np.concatenate(keys)
        return nodes

    def _match(self, pieces: PieceTrie) -> None:
        """Find each node's outgoing edges, longest first. Out-of-vocabulary characters use byte fallback."""
        nodes = np.arange(1, len(self._rests))
        cursors = nodes
        states = np.zeros_like(nodes)
        is_oov = np.arange(len(self._rests)) > 0
        matches = []
        while len(nodes):
            suffixes = self._rests[cursors]
            states = pieces.trie.take(states << 8 | suffixes & 255).astype(np.intp)
            cursors = suffixes >> 8
            matched_ids = pieces.piece_at[states]
            hits = np.flatnonzero(matched_ids >= 0)
            start_nodes, ids = nodes[hits], matched_ids[hits]
            matches.append((start_nodes, ids, cursors[hits]))
            is_oov[start_nodes[pieces.is_character[ids]]] = False
            active = np.flatnonzero((states > 0) & (cursors > 0))
            nodes = nodes[active]
            states = states[active]
            cursors = cursors[active]
        fallback = (
            np.flatnonzero(is_oov),
            pieces.byte_ids[self._rests[is_oov] & 255],
            self._rests[is_oov] >> 8,
        )
        edges = [
            np.concatenate(field)
            for field in zip(*reversed(matches), fallback, strict=True)
        ]
        order = np.argsort(edges[0], kind="stable")
        self.node, self.piece, self._next_node = (field[order] for field in edges)
        self.length, self.degree = pieces.lengths[self.piece], np.bincount(
            self.node, minlength=len(self._rests)
        )
        self.first_edge = lengths_to_offsets(self.degree)

    def _weigh(self, pieces: PieceTrie) -> None:
        """Compute edge probabilities with the backward algorithm, summing path weights in log space."""
        log_beta = np.zeros(len(self._rests))
        edge_scores = pieces.log_weights[self.piece]
        for start, end in pairwise(self._layers):
            edges = slice(self.first_edge[start], self.first_edge[end])
            first_edges = self.first_edge[start:end]
            edge_scores[edges] += log_beta[self._next_node[edges]]
            log_beta[start:end] = np.maximum.reduceat(
                edge_scores[edges], first_edges - first_edges[0]
            )
            scaled_weights = np.exp(edge_scores[edges] - log_beta[self.node[edges]])
            log_beta[start:end] += np.log(
                np.bincount(self.node[edges] - start, scaled_weights)
            )
        # Quantize to multiples of a power of two, so a text's sums are exact and don't depend on its batch.
        self.log_chance = np.minimum(
            np.round((edge_scores - log_beta[self.node]) * 2**24) / 2**24, 0
        )
        self._chance = np.exp(self.log_chance)
        self._chance[self.first_edge[2:] - 1] = np.inf

    def complete(
        self,
        path: np.ndarray,
        resume_at: np.ndarray,
        last_edge: np.ndarray,
        uniform: Callable[..., np.ndarray],
    ) -> None:
        """Sample each text's edges from position ``resume_at`` on, writing them to ``path`` at their start positions.

        ``last_edge`` is the edge leading to that position, if any. ``uniform`` returns a random number for each text
        and position. Sampling is vectorized across chunks.
        """
        text_ids = self._text_of_chunk
        positions = np.maximum(self._cuts[:-1], resume_at[text_ids])
        nodes = np.where(positions < self._cuts[1:], self._chunk_nodes, 0)
        mid_chunk = (nodes > 0) & (positions > self._cuts[:-1])
        nodes[mid_chunk] = self._next_node[last_edge[text_ids[mid_chunk]]]
        while len(active := np.flatnonzero(nodes)):
            text_ids = text_ids[active]
            positions = positions[active]
            edges = self.first_edge[nodes[active]]
            residual = uniform(text_ids, positions) - self._chance[edges]
            pending = np.arange(len(edges))
            while len(to_advance := np.flatnonzero(residual > 0)):
                pending = pending[to_advance]
                edges[pending] += 1
                residual = residual[to_advance] - self._chance[edges[pending]]
            path[positions] = edges
            positions = positions + self.length[edges]
            nodes = self._next_node[edges]
