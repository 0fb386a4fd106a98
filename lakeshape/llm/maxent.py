"""Numerical routines for a hashed maximum-entropy model with a class-factored softmax (Goodman 2001, Mikolov 2011).

An output is predicted by ``width``-way decisions: first its class, then its index within the class. A decision's
logits are its log priors plus one weight row per context feature: the last token (bigram), the last two tokens
(trigram), the second-to-last token (skip) and the last token's suffix. The last class holds any number of outputs in
a binary tree of subclasses (hierarchical softmax). Each binary decision uses one scalar weight per feature, so
predicting one of n outputs takes log2(n) of them. Weight rows and scalar weights are indexed by feature hashing.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise

import numpy as np

from lakeshape.llm.batches import scramble

# A context token is an integer whose low bits encode its suffix.
SUFFIX_BITS = 16

_NUM_FEATURES = 4
_DECISIONS_PER_CHUNK = 1_024
_ROWS_PER_CHUNK = 512
_TOKENS_PER_STEP = 32_768
_CACHE_LINE_BYTES = 64

# A feature's 15 weights for a subtree of this depth are stored together in one cache line.
_LEVELS_PER_BLOCK = 4

# Keeps every probability within float32 range.
_MAX_WEIGHT = 8


def _allocate_aligned(
    num_rows: int, width: int, values: np.ndarray | float | None = None
) -> np.ndarray:
    """Allocate a cache-aligned float32 array, so its rows and blocks span as few cache lines as possible."""
    buffer = np.empty(4 * num_rows * width + _CACHE_LINE_BYTES, np.uint8)
    array = np.ndarray(
        (num_rows, width), np.float32, buffer, -buffer.ctypes.data % _CACHE_LINE_BYTES
    )
    if values is not None:
        array[:] = values
    return array


def _get_rows(table: np.ndarray, rows: np.ndarray, buffer: np.ndarray) -> np.ndarray:
    """Gather the table's ``rows`` into the start of ``buffer``. The default mode of ``take`` would copy them twice."""
    return table.take(rows, axis=0, out=buffer[: len(rows)], mode="clip")


def _set_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Overwrite the table's ``rows``, copying each row as a single element."""
    row_dtype = f"V{table.itemsize * table.shape[1]}"
    table.view(row_dtype).put(rows, values.view(row_dtype))


def _stable_sort_with_indexes(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort keys of up to 31 bits. Return the sorted keys and their original indexes."""
    index_bits = len(keys).bit_length()
    packed = keys.astype(
        np.min_scalar_type(int(keys.max(initial=0)) << index_bits | 1 << 31)
    )
    packed <<= index_bits
    packed |= np.arange(len(keys), dtype=packed.dtype)
    packed.sort()
    return (packed >> index_bits).astype(np.int64), (
        packed & (1 << index_bits) - 1
    ).astype(np.int64)


def _sum_rows(
    rows: np.ndarray, values: np.ndarray, indexes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sum ``values[indexes]`` grouped by ``rows``. Yield chunks of distinct rows, with their sums in a reused buffer.

    The last row of ``values`` must be zeros. It pads groups of similar size so that they can be summed together.
    """
    rows, row_order = _stable_sort_with_indexes(rows)
    starts = np.flatnonzero(np.diff(rows, prepend=-1) > 0)
    rows, counts, indexes = (
        rows[starts],
        np.diff(starts, append=len(rows)),
        indexes.take(row_order, mode="clip"),
    )
    alignment = 1 << np.maximum(np.frexp(counts)[1] - 3, 0)
    padded, order = _stable_sort_with_indexes((counts + alignment - 1) & -alignment)
    inverse_order = _stable_sort_with_indexes(order)[1]
    batches = []
    for first, last in pairwise(
        np.flatnonzero(np.diff(padded, prepend=0, append=0)).tolist()
    ):
        offsets, bucket = np.arange(padded[first])[:, None], order[first:last]
        value_ids = indexes.take(starts[bucket] + offsets, mode="clip")
        np.putmask(value_ids, offsets >= counts[bucket], len(values) - 1)
        size = max(1, _DECISIONS_PER_CHUNK // len(offsets))
        batches += [
            (first + start, value_ids[:, start : start + size].copy())
            for start in range(0, len(bucket), size)
        ]
    width = values.shape[1]
    sums = _allocate_aligned(len(rows), width)
    buffer = _allocate_aligned(padded.max(initial=_DECISIONS_PER_CHUNK), width)
    for start, value_ids in batches:
        gathered = _get_rows(values, value_ids.ravel(), buffer).reshape(
            *value_ids.shape, width
        )
        np.add.reduce(
            gathered, out=sums[start : start + value_ids.shape[1]], initial=None
        )
    for start in range(0, len(rows), _ROWS_PER_CHUNK):
        chunk = slice(start, start + _ROWS_PER_CHUNK)
        yield rows[chunk], _get_rows(sums, inverse_order[chunk], buffer)


def _hash_features(events: np.ndarray) -> list[np.ndarray]:
    """Hash the events' contexts, returning one array per feature."""
    last, second_last = events[1:].astype(np.uint64)
    bigram = scramble(last)
    return [
        bigram,
        *map(
            scramble, (bigram + second_last, second_last, last & (1 << SUFFIX_BITS) - 1)
        ),
    ]


def _subclass_weights(weights: np.ndarray) -> np.ndarray:
    """Return a view of the subclass weights (the second half of ``weights``), with one row per feature."""
    return weights.reshape(2 * _NUM_FEATURES, -1)[_NUM_FEATURES:]


def _sibling_odds(masses: Sequence[float]) -> np.ndarray:
    """Return the ratio of each subclass node's sibling mass to its own. Node n has children 2n and 2n + 1."""
    level_size = 1 << max(len(masses) - 1, 0).bit_length()
    tree = np.zeros(2 * level_size)
    tree[level_size : level_size + len(masses)] = masses
    siblings = tree.reshape(-1, 2)
    while level_size := level_size // 2:
        tree[level_size : 2 * level_size] = siblings[level_size : 2 * level_size].sum(
            axis=1
        )
    return np.divide(
        siblings[:, ::-1].ravel(), tree, out=np.zeros_like(tree), where=tree > 0
    ).astype(np.float32)


@dataclass(frozen=True)
class MaxEnt:
    """A maximum-entropy model. Each event is a column of three integers: output, last token, second-to-last token."""

    log_shares: np.ndarray
    weights: np.ndarray
    subclass_odds: np.ndarray

    @classmethod
    def untrained(
        cls, masses: np.ndarray, hash_bits: int, last_class: Sequence[float] = ()
    ) -> MaxEnt:
        """Create a model that predicts outputs in proportion to ``masses``, a square matrix with one row per class.

        The last row holds a single mass, which is split among the remaining outputs in proportion to ``last_class``.
        """
        priors = np.vstack([masses.sum(axis=1), masses])
        priors /= np.maximum(priors.sum(axis=1, keepdims=True), np.finfo(float).tiny)
        with np.errstate(divide="ignore"):
            log_priors = np.log(priors, out=priors).astype(np.float32)
        weights = np.zeros((2 * _NUM_FEATURES << hash_bits, len(masses)), np.float32)
        return cls(log_priors, weights, _sibling_odds(last_class))

    def __setstate__(self, state: dict) -> None:
        """Restore the weights' cache alignment when a task unpickles the model."""
        vars(self).update(
            state, weights=_allocate_aligned(*state["weights"].shape, state["weights"])
        )

    @cached_property
    def _factors(self) -> np.ndarray:
        """The exponentiated weight rows, cached because they are read far more often than they are updated."""
        rows = self.weights[: len(self.weights) // 2]
        return np.exp(rows, out=_allocate_aligned(*rows.shape))

    def _paths(self, outputs: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the event index, ``log_shares`` row and label of each class and within-class decision."""
        width = self.weights.shape[1]
        outputs = np.minimum(outputs, (width - 1) * width)
        classes = outputs // width
        has_options = np.isfinite(self.log_shares).sum(axis=1) > 1
        class_events = np.arange(len(outputs) * has_options[0])
        member_events = np.flatnonzero(has_options[1:][classes])
        parents = classes[member_events]
        labels = np.append(
            classes[: len(class_events)], outputs[member_events] - parents * width
        )
        return (
            np.append(class_events, member_events),
            np.append(np.zeros_like(class_events), parents + 1),
            labels,
        )

    def _halvings(self, events: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Evaluate the binary decisions in the subclass tree for chunks of events, with one row per tree level.

        Yields the event indexes, each feature's weight indexes, the branches taken as -1 or 1, and the prior and
        context-conditioned odds against those branches.
        """
        width = self.weights.shape[1]
        weights = _subclass_weights(self.weights)
        size = len(self.subclass_odds) // 2
        tail_ids = np.flatnonzero(events[0] >= (width - 1) * width)
        leaves = events[0, tail_ids] - (width - 1) * width + size
        features = _hash_features(np.stack([field[tail_ids] for field in events]))
        multipliers = np.stack([scramble(~feature) | 1 for feature in features])
        levels = np.arange(size.bit_length() - 1)[:, None]
        bits = weights.shape[1].bit_length() - 1
        block_ids, depth_in_block = np.divmod(levels[::-1], _LEVELS_PER_BLOCK)
        for start in range(0, len(tail_ids), _DECISIONS_PER_CHUNK):
            chunk = slice(start, start + _DECISIONS_PER_CHUNK)
            nodes = leaves[chunk] >> levels
            parents = nodes >> 1
            blocks = multipliers[:, None, chunk] * parents[::-_LEVELS_PER_BLOCK].view(
                np.uint64
            )
            blocks >>= 64 - bits
            parents &= (1 << depth_in_block) - 1 & (1 << bits) - 1
            parents |= 1 << depth_in_block & (1 << bits) - 1
            slots = []
            logits = np.zeros(nodes.shape, np.float32)
            for feature_weights, feature_blocks in zip(
                weights, blocks.view(np.int64), strict=True
            ):
                feature_slots = feature_blocks.take(block_ids.ravel(), axis=0)
                feature_slots ^= parents
                logits += feature_weights.take(feature_slots, mode="wrap")
                slots.append(feature_slots)
            logits.clip(
                -_NUM_FEATURES * _MAX_WEIGHT, _NUM_FEATURES * _MAX_WEIGHT, out=logits
            )
            signs = 2 * (nodes.astype(np.int32) & 1).astype(np.float32) - 1
            prior_odds = self.subclass_odds.take(nodes, mode="wrap")
            yield tail_ids[chunk], slots, signs, prior_odds, prior_odds * np.exp(
                -signs * logits
            )

    def _decide(self, events: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each decision's event index, ``log_shares`` row, weight rows and label."""
        num_buckets = len(self.weights) // (2 * _NUM_FEATURES)
        event_ids, prior_rows, labels = self._paths(events[0])
        rows = np.empty((_NUM_FEATURES, len(event_ids)), np.int64)
        for i, feature in enumerate(_hash_features(events)):
            hashes = scramble(
                feature.take(event_ids, mode="clip") + prior_rows.view(np.uint64)
            )
            np.add(
                hashes.view(np.int64) & (num_buckets - 1), num_buckets * i, out=rows[i]
            )
        return event_ids, prior_rows, rows, labels

    def _weigh(
        self, prior_rows: np.ndarray, rows: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield each decision chunk's slice, unnormalized probabilities (in a reused buffer) and their row sums."""
        priors = _allocate_aligned(*self.log_shares.shape, np.exp(self.log_shares))
        score_buffer, factor_buffer = (
            _allocate_aligned(_ROWS_PER_CHUNK, priors.shape[1]) for _ in range(2)
        )
        for start in range(0, len(prior_rows), _ROWS_PER_CHUNK):
            chunk = slice(start, min(start + _ROWS_PER_CHUNK, len(prior_rows)))
            scores = _get_rows(priors, prior_rows[chunk], score_buffer)
            for feature_rows in rows[:, chunk]:
                scores *= _get_rows(self._factors, feature_rows, factor_buffer)
            yield chunk, scores, np.einsum("ij->i", scores)

    def _chances(
        self, prior_rows: np.ndarray, rows: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Return each label's probability. Consecutive decisions that differ only in their label are scored once."""
        is_run_start = np.diff(prior_rows, prepend=-1) != 0
        is_run_start[1:] |= (rows[:, 1:] != rows[:, :-1]).any(axis=0)
        run_starts = np.flatnonzero(is_run_start)
        run_ids = np.cumsum(is_run_start) - 1
        offsets = np.append(run_starts, len(labels))
        probs = np.empty(len(labels), np.float32)
        for runs, scores, totals in self._weigh(
            prior_rows[run_starts], rows.take(run_starts, axis=1, mode="clip")
        ):
            chunk = slice(offsets[runs.start], offsets[runs.stop])
            score_rows = run_ids[chunk] - runs.start
            probs[chunk] = (
                scores.ravel()[score_rows * scores.shape[1] + labels[chunk]]
                / totals[score_rows]
            )
        return probs

    def log_gains(self, events: np.ndarray) -> np.ndarray:
        """Return the natural log of the ratio of each output's conditional probability to its prior."""
        # Sort by the low bits of the context for cache locality: adjacent events then mostly use the same weights.
        order = _stable_sort_with_indexes(
            (events[1] >> SUFFIX_BITS & 0x1FFFF) << 14 | events[2] & 0x3FFF
        )[1]
        gains = np.empty(len(order))
        for start in range(0, len(order), _TOKENS_PER_STEP):
            indexes = order[start : start + _TOKENS_PER_STEP]
            batch = np.stack([field[indexes] for field in events])
            sums = np.zeros(len(indexes))
            event_ids, prior_rows, rows, labels = self._decide(batch)
            log_priors = self.log_shares.ravel()[
                prior_rows * self.log_shares.shape[1] + labels
            ]
            sums += np.bincount(
                event_ids,
                np.log(self._chances(prior_rows, rows, labels)) - log_priors,
                len(sums),
            )
            for event_ids, _, _, prior_odds, odds in self._halvings(batch):
                sums[event_ids] += np.log((1 + prior_odds) / (1 + odds)).sum(
                    axis=0, dtype=np.float64
                )
            gains[indexes] = sums
        return gains

    def _sparse_gradient(
        self, events: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indexes and gradients of the weight rows that the events use, in chunks."""
        _, prior_rows, rows, labels = self._decide(events)
        # Decisions that follow the same token share weight rows, so grouping them improves memory locality.
        order = _stable_sort_with_indexes(rows[0])[1]
        inverse_order = np.empty_like(labels)
        inverse_order[order], labels = np.arange(len(order)), labels[order]
        errors = _allocate_aligned(len(labels) + 1, self.weights.shape[1])
        errors[-1] = 0
        label_indexes = np.arange(len(labels)) * errors.shape[1] + labels
        for chunk, scores, totals in self._weigh(
            prior_rows[order], rows.take(order, axis=1, mode="clip")
        ):
            scores *= (1 / totals)[:, None]
            errors[chunk] = scores
            errors.ravel()[label_indexes[chunk]] -= 1
        for feature_rows in rows:
            yield from _sum_rows(feature_rows, errors, inverse_order)

    def gradient(self, events: np.ndarray) -> np.ndarray:
        """Compute the gradient of the events' negative log-likelihood."""
        grad = np.zeros_like(self.weights)
        for rows, row_grads in self._sparse_gradient(events):
            grad[rows] = row_grads
        for _, slots, signs, _, odds in self._halvings(events):
            for feature_grad, feature_slots in zip(
                _subclass_weights(grad), slots, strict=True
            ):
                np.subtract.at(feature_grad, feature_slots, signs * odds / (1 + odds))
        return grad

    def _step(
        self, events: np.ndarray, squared_grad_sums: np.ndarray, learning_rate: float
    ) -> None:
        """Apply one in-place AdaGrad update to the weight rows that the events use."""
        buffers = [
            _allocate_aligned(_ROWS_PER_CHUNK, self.weights.shape[1]) for _ in range(2)
        ]
        for rows, step in self._sparse_gradient(events):
            scale = _get_rows(squared_grad_sums, rows, buffers[0])
            scale += np.square(step, out=buffers[1][: len(rows)])
            _set_rows(squared_grad_sums, rows, scale)
            step *= -learning_rate
            step /= np.sqrt(scale, out=scale)
            step += _get_rows(self.weights, rows, buffers[0])
            _set_rows(
                self.weights, rows, step.clip(-_MAX_WEIGHT, _MAX_WEIGHT, out=step)
            )
            _set_rows(self._factors, rows, np.exp(step, out=step))

    def _step_subclasses(
        self, events: np.ndarray, hessian_sums: np.ndarray, learning_rate: float
    ) -> None:
        """Apply diagonal Newton steps in place. They decay faster than AdaGrad, whose noise accumulates over levels."""
        # An unpickled array has its own dtype instance, which makes ``np.add.at`` much slower. A view resets the dtype.
        subclass_views = _subclass_weights(
            self.weights.view(np.float32)
        ), _subclass_weights(hessian_sums.view(np.float32))
        for _, slots, signs, _, odds in self._halvings(events):
            errors = (odds / (1 + odds)).view(np.float32)
            step = (learning_rate * signs * errors).ravel()
            hessian = (errors * (1 - errors)).ravel()
            for weights, sums, feature_slots in zip(
                *subclass_views, slots, strict=True
            ):
                np.add.at(sums, feature_slots.ravel(), hessian)
                np.add.at(
                    weights,
                    feature_slots.ravel(),
                    step / sums.take(feature_slots.ravel(), mode="wrap"),
                )

    def learn(
        self, batches: Iterable[np.ndarray], learning_rate: float
    ) -> tuple[np.ndarray, int]:
        """Train a copy of the model on batches of events. Return the weight delta and the event count."""
        model = replace(
            self, weights=_allocate_aligned(*self.weights.shape, self.weights)
        )
        event_count = 0
        # A positive initial accumulator value damps the updates of rare features.
        accumulators = _allocate_aligned(*self.weights.shape, 16)
        # AdaGrad divides by the square root, so this gives both optimizers the same initial step size.
        np.sqrt(_subclass_weights(accumulators), out=_subclass_weights(accumulators))
        for events in batches:
            # The optimizers update disjoint weights, so each runs over the whole batch in turn for cache locality.
            for step_fn in (model._step, model._step_subclasses):
                for start in range(0, events.shape[1], _TOKENS_PER_STEP):
                    step_fn(
                        events[:, start : start + _TOKENS_PER_STEP],
                        accumulators,
                        learning_rate,
                    )
            event_count += events.shape[1]
        return np.subtract(model.weights, self.weights, out=model.weights), event_count
