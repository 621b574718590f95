"""Cluster subword ids into the groups and subgroups of a two-level hierarchical softmax.

The model can only distinguish ids by subgroup, so ids with similar predecessors should be grouped
together. Each id is represented by the distribution of its predecessors, and the vocabulary is
recursively bisected along the first principal component of those representations.
"""

from typing import NamedTuple

import numpy as np

BRANCHES = 16

# Predecessor ids are bucketed modulo this value, so the count matrix has a fixed size.
CONTEXTS = 61

# Sublinear weighting favours frequent ids in a split without pushing all rare ids into one subgroup.
_WEIGHT_POWER = 0.75


def _split_by_principal_component(
    ids: np.ndarray, profiles: np.ndarray, weights: np.ndarray
) -> list[np.ndarray]:
    """Split the ids at their weighted mean along the first principal component of their profiles."""
    if len(ids) < 2:
        return [ids, ids[:0]]
    centred = profiles[ids] - np.average(profiles[ids], axis=0, weights=weights[ids])
    component = np.linalg.eigh((centred.T * weights[ids]) @ centred).eigenvectors[:, -1]
    above_mean = centred @ component > 0
    return [ids[~above_mean], ids[above_mean]]


def _assign_subgroups(counts: np.ndarray) -> np.ndarray:
    """Assign each id to a subgroup. Unseen ids get the subgroup of the least frequent observed id."""
    totals = counts.sum(axis=1)
    subgroup = np.zeros(len(counts), np.uint8)
    if not len(seen_ids := np.flatnonzero(totals)):
        return subgroup
    # After the square root, Euclidean distance corresponds to the Hellinger distance between the distributions.
    profiles = np.sqrt(
        (counts[seen_ids] + counts.sum(axis=0) / totals.sum())
        / (totals[seen_ids, None] + 1)
    )
    clusters, weights = [np.arange(len(seen_ids))], totals[seen_ids] ** _WEIGHT_POWER
    while len(clusters) < BRANCHES**2:
        clusters = [
            child
            for cluster in clusters
            for child in _split_by_principal_component(cluster, profiles, weights)
        ]
    for subgroup_id, cluster in enumerate(clusters):
        subgroup[seen_ids[cluster]] = subgroup_id
    subgroup[totals == 0] = subgroup[seen_ids[weights.argmin()]]
    return subgroup


class Vocabulary(NamedTuple):
    """Per-id ``log_frequency`` and ``subgroup``, with the group and within-group ``priors``."""

    log_frequency: np.ndarray
    subgroup: np.ndarray
    priors: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray, smoothing: float = 0.1) -> "Vocabulary":
        """Build a vocabulary from a co-occurrence matrix of ids (rows) by contexts (columns)."""
        smoothed = counts.sum(axis=1) + smoothing
        subgroup = _assign_subgroups(counts)
        frequency = smoothed / smoothed.sum()
        subgroup_probs = np.bincount(subgroup, frequency, BRANCHES**2).reshape(
            BRANCHES, BRANCHES
        )
        group_probs = subgroup_probs.sum(axis=1)
        priors = np.vstack(
            [group_probs, subgroup_probs / np.maximum(group_probs, 1e-300)[:, None]]
        )
        return cls(np.log(frequency), subgroup, priors.astype(np.float32))
