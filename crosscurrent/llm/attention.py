"""A small causal self-attention model over subword ids, with its gradients, in NumPy.

An input is the sum of three embeddings: of an id, of the pair that it forms with the id before it, and of
its position. The pairs let a narrow model remember how words are spelt. One head attends to the window
so far, and a rectified residual sum predicts the next id.

A softmax over the whole vocabulary would cost a thousand times as much as all the rest, so ids are sorted
into groups and subgroups by their contexts. The model picks the group and then the subgroup by two small
softmaxes; within a subgroup, ids keep their corpus frequencies. The probabilities of all ids add up to
one, and before training they are just those frequencies.
"""

from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

from crosscurrent.llm.vocabulary import BRANCHES, Vocabulary
from crosscurrent.llm.words import (
    Ragged,
    lengths_to_offsets,
    run_indices,
    concat_ranges,
)

_LEARNING_RATE = 0.25

# A short stream is learnt in smaller batches, so that it still makes enough steps.
_TOKENS_PER_STEP = 16_384
_MIN_STEPS = 200

# Logits are held within this, so that single precision neither overflows nor sums to zero.
_MAX_LOGIT = 80

# The rectifier's floor lies below the small values that training starts from, so no unit starts out dead.
_FLOOR = -1

# Pairs of ids share this many embeddings by Fibonacci hashing, whose factor is their number over the golden ratio.
_PAIR_BUCKETS = 1 << 16
_PAIR_HASH_MULTIPLIER = 40_503


class Weights(NamedTuple):
    """Views of one table with a column per model dimension. ``match`` is the product of query and key maps."""

    embedding: np.ndarray
    position: np.ndarray
    match: np.ndarray
    value: np.ndarray
    heads: np.ndarray

    @classmethod
    def within(cls, table: np.ndarray, window: int) -> "Weights":
        width = table.shape[1]
        sizes = [window, width, width, (1 + BRANCHES) * BRANCHES]
        *others, heads = (
            table[a:b]
            for a, b in pairwise(accumulate([0, len(table) - sum(sizes), *sizes]))
        )
        return cls(*others, heads.reshape(1 + BRANCHES, BRANCHES, width))


def _fast_exp2(logits: np.ndarray) -> np.ndarray:
    """Schraudolph's exponential to base two, which writes a logit into a float's exponent, in place.

    It is within 7% of the true one. Every softmax divides by its own sum, so probabilities stay exact.
    """
    logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits)
    # Above 2**9, the first nine bits of the mantissa are a whole number: the logit plus the exponent's bias.
    logits += 2**9 + 127
    bits = logits.view(np.uint32)
    bits <<= 9
    return logits


def _put_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """``table[rows] = values``, moving each row as one item, which is faster for short rows."""
    whole_row = f"V{table.strides[0]}"
    table.view(whole_row).put(rows, values.view(whole_row))


class _ForwardPass:
    """One forward pass over a batch of windows, holding what the backward pass needs.

    ``windows`` holds the embedding rows of the ids and then those of their pairs. ``places`` are the flat
    positions to predict from, and ``subgroups`` what really follows there.
    """

    def __init__(
        self,
        weights: Weights,
        priors: np.ndarray,
        windows: np.ndarray,
        places: np.ndarray,
        subgroups: np.ndarray,
    ):
        self.weights = weights
        self.priors = priors
        self.windows = windows
        window, width = weights.position.shape
        self.inputs = weights.embedding.take(windows[0], axis=0)
        self.inputs += weights.embedding.take(windows[1], axis=0)
        self.inputs += weights.position
        flat = self.inputs.reshape(-1, width)
        self.queries = (flat @ weights.match).reshape(self.inputs.shape)
        self.attention = _fast_exp2(self.queries @ self.inputs.mT)
        self.attention *= np.tri(window, dtype=flat.dtype)
        rows = self.attention.reshape(-1, window)
        rows *= 1 / (rows @ np.ones((window, 1), flat.dtype))
        self.context = (self.attention @ self.inputs).reshape(flat.shape)

        # Sorted by group, the positions that share a second softmax lie together.
        self.order = np.argsort(subgroups // BRANCHES, kind="stable")
        self.places, following = places.take(self.order), subgroups.take(self.order)
        ends = np.searchsorted(
            following // BRANCHES, np.arange(BRANCHES + 1, dtype=following.dtype)
        )
        residual = self.context @ weights.value
        residual += flat
        self.hidden = residual.clip(_FLOOR, np.inf, out=residual).take(
            self.places, axis=0
        )
        # For each softmax head, its level and the sorted positions that it serves.
        self.spans = [
            (0, slice(None)),
            *[(1, slice(*pair)) for pair in pairwise(ends.tolist())],
        ]
        # Positions run along the last axis, where NumPy's loops are long.
        logits = np.empty((2, BRANCHES, len(places)), flat.dtype)
        for head, (level, span) in enumerate(self.spans):
            np.matmul(
                weights.heads[head], self.hidden[span].T, out=logits[level, :, span]
            )
        self.odds = _fast_exp2(logits)
        self.totals = np.empty((2, len(places)), flat.dtype)
        for head, (level, span) in enumerate(self.spans):
            np.matmul(
                priors[head], self.odds[level, :, span], out=self.totals[level, span]
            )
        branches = np.stack(
            [following // BRANCHES, BRANCHES + (following & (BRANCHES - 1))],
            dtype=np.int64,
        )
        self.chosen = branches * len(places) + np.arange(len(places))

    @property
    def lifts(self) -> np.ndarray:
        """At each place, how many times likelier than its frequency the model finds what follows."""
        lifts = np.empty(len(self.places))
        lifts[self.order] = np.multiply(
            *self.odds.take(self.chosen).astype(float) / self.totals
        )
        return lifts

    def backward(self, slopes: Weights) -> np.ndarray:
        """Write the gradient of the negative log-likelihood into ``slopes``; return that of the inputs."""
        weights, shape = self.weights, self.inputs.shape
        errors = self.odds
        errors *= (1 / self.totals)[:, None]
        for head, (level, span) in enumerate(self.spans):
            errors[level, :, span] *= self.priors[head, :, None]
        errors.ravel()[self.chosen] -= 1
        # A last row of zeros serves the positions that predict nothing.
        padded = np.zeros((2, len(self.places) + 1, shape[2]), errors.dtype)
        by_level = padded[:, :-1]
        rows = np.full(len(self.context), len(self.places))
        for head, (level, span) in enumerate(self.spans):
            np.matmul(errors[level, :, span], self.hidden[span], out=slopes.heads[head])
            np.matmul(
                errors[level, :, span].T, weights.heads[head], out=by_level[level, span]
            )
        by_level[0] += by_level[1]
        by_level[0] *= self.hidden > _FLOOR
        rows[self.places] = np.arange(len(self.places))
        residual = padded[0].take(rows, axis=0)

        slopes.value[:] = self.context.T @ residual
        context = (residual @ weights.value.T).reshape(shape)
        logits = context @ self.inputs.mT
        expected = (context.reshape(residual.shape) * self.context) @ np.ones(
            shape[2], errors.dtype
        )
        logits -= expected.reshape(*shape[:2], 1)
        logits *= self.attention
        queries = (logits @ self.inputs).reshape(residual.shape)
        slopes.match[:] = self.inputs.reshape(residual.shape).T @ queries
        inputs = (residual + queries @ weights.match.T).reshape(shape)
        inputs += self.attention.mT @ context
        inputs += logits.mT @ self.queries
        slopes.position[:] = inputs.sum(axis=0)
        return inputs


class AttentionModel(NamedTuple):
    """The weights of a model over ``vocabulary``, whose last id ends every text and so also precedes one."""

    vocabulary: Vocabulary
    table: np.ndarray
    window: int

    @classmethod
    def untrained(
        cls, vocabulary: Vocabulary, width: int, window: int, seed: int
    ) -> "AttentionModel":
        n_rows = (
            len(vocabulary.subgroup)
            + _PAIR_BUCKETS
            + window
            + 2 * width
            + (1 + BRANCHES) * BRANCHES
        )
        table = (
            np.random.default_rng(seed)
            .normal(0, 0.1, (n_rows, width))
            .astype(np.float32)
        )
        weights = Weights.within(table, window)
        weights.heads[:] = weights.embedding[-_PAIR_BUCKETS:] = 0
        return cls(vocabulary, table, window)

    def _preceding(self, ids: np.ndarray, starts: np.ndarray | int = 0) -> np.ndarray:
        preceding = np.roll(ids, 1)
        preceding[starts] = len(self.vocabulary.subgroup) - 1
        return preceding

    def _pair_rows(self, firsts: np.ndarray, seconds: np.ndarray) -> np.ndarray:
        """The embedding row of each pair of ids. No pair reaches back across the end of a text."""
        n_ids = len(self.vocabulary.subgroup)
        hashed = (
            firsts * (seconds != n_ids - 1) * np.uint32(_PAIR_HASH_MULTIPLIER) + seconds
        )
        return n_ids + (hashed & (_PAIR_BUCKETS - 1))

    def _run(
        self,
        ids: np.ndarray,
        preceding: np.ndarray,
        spots: np.ndarray,
        scored: np.ndarray,
    ) -> _ForwardPass:
        """A pass over windows of positions in the ids, predicting the ids at those that are ``scored``."""
        places = np.flatnonzero(scored)
        latest = preceding.take(spots, mode="clip")
        windows = np.stack(
            [latest, self._pair_rows(preceding.take(spots - 1, mode="clip"), latest)],
            dtype=np.int64,
        )
        subgroups = self.vocabulary.subgroup.take(ids.take(spots.take(places)))
        return _ForwardPass(
            Weights.within(self.table, self.window),
            self.vocabulary.priors,
            windows,
            places,
            subgroups,
        )

    def trained_on(self, ids: np.ndarray, seed: int) -> "AttentionModel":
        """The model after one pass of AdaGrad over all windows of a stream of texts, in a seeded order."""
        model = self._replace(table=self.table.copy())
        preceding = self._preceding(ids)
        n_embeddings, width = Weights.within(self.table, self.window).embedding.shape
        starts = np.random.default_rng(seed).permutation(
            np.arange(0, len(ids), self.window)
        )
        batches = np.array_split(
            starts, min(max(len(ids) // _TOKENS_PER_STEP, _MIN_STEPS), len(starts))
        )
        squares = np.ones_like(self.table)
        shared = np.empty_like(self.table[n_embeddings:])
        slopes = Weights.within(shared, self.window)
        slots = np.empty(len(self.table), np.int64)
        always_present = np.arange(len(self.table)) >= n_embeddings
        for step, batch in enumerate(batches):
            spots = batch[:, None] + np.arange(self.window)
            run = model._run(ids, preceding, spots, spots < len(ids))
            inputs = run.backward(slopes).reshape(-1, width)
            # Only the embeddings of the ids and pairs in the batch have a gradient.
            present = always_present.copy()
            present[run.windows.ravel()] = True
            rows = np.flatnonzero(present)
            slots[rows] = np.arange(len(rows))
            singles, pairs = slots.take(run.windows.reshape(2, -1))
            gradient = np.empty((len(rows), width), shared.dtype)
            for total, column in zip(gradient.T, inputs.T.astype(float, order="C")):
                total[:] = np.bincount(singles, column, len(rows)) + np.bincount(
                    pairs, column, len(rows)
                )
            gradient[-len(shared) :] = shared
            summed = squares.take(rows, axis=0) + gradient**2
            gradient *= (
                _LEARNING_RATE * (1 - step / len(batches)) ** 0.5 / np.sqrt(summed)
            )
            _put_rows(squares, rows, summed)
            _put_rows(model.table, rows, model.table.take(rows, axis=0) - gradient)
        return model

    def log_probabilities(self, texts: Ragged, overlap: int) -> np.ndarray:
        """The natural logarithm of each text's probability.

        A text's windows overlap by ``overlap`` ids, which a later window uses only as context, so that
        every id is scored exactly once. Windows of all texts are batched together.
        """
        ids, stride = texts.values, self.window - overlap
        counts = np.maximum(-(-(texts.lengths - overlap) // stride), 1)
        text = run_indices(counts)
        number = concat_ranges(0, counts)
        preceding = self._preceding(ids, texts.bounds[:-1])
        steps = np.arange(self.window)
        totals = np.zeros(len(counts))
        for batch in np.array_split(
            np.arange(len(text)), -(-len(text) * self.window // _TOKENS_PER_STEP)
        ):
            own = text[batch]
            spots = (texts.bounds[own] + number[batch] * stride)[:, None] + steps
            scored = (spots < texts.bounds[own + 1, None]) & (
                (steps >= overlap) | (number[batch, None] == 0)
            )
            logs = np.log(self._run(ids, preceding, spots, scored).lifts)
            logs += self.vocabulary.log_frequency.take(ids.take(spots[scored]))
            np.add.at(
                totals,
                own,
                np.add.reduceat(logs, lengths_to_offsets(scored.sum(axis=1))[:-1]),
            )
        return totals
