"""Find connected components of similar sets within a bounded block, without materializing the pairs."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa

from orecart.llm.buffers import lengths_to_offsets, concat_ranges

# Verify candidates in small batches, since each match can make many of the remaining comparisons unnecessary.
CANDIDATES_PER_STEP = 32


class _RaggedArray:
    """Variable-length integer lists stored in one flat array."""

    def __init__(self, items: np.ndarray, lengths: np.ndarray):
        self.items = items
        self.lengths = lengths
        self._starts = lengths_to_offsets(lengths)[:-1]

    @classmethod
    def renumbered(cls, column: pa.ChunkedArray) -> _RaggedArray:
        """Build a ragged array from a list column, dictionary-encoding its values as integers from 0."""
        lists = column.combine_chunks()
        codes = lists.flatten().dictionary_encode().indices.to_numpy()
        return cls(codes, lists.value_lengths().to_numpy().astype(np.int64))

    def inverted(self) -> _RaggedArray:
        """Return an inverted index from each value to the lists that contain it."""
        list_indices = np.repeat(np.arange(len(self.lengths)), self.lengths)
        return _RaggedArray(
            list_indices[np.argsort(self.items, kind="stable")], np.bincount(self.items)
        )

    def __getitem__(self, indices: np.ndarray | list[int]) -> np.ndarray:
        return self.items[concat_ranges(self._starts[indices], self.lengths[indices])]


def link_block(members: pa.Table, threshold: Fraction) -> pa.Table:
    """Merge the groups of members that share a key and have a Jaccard similarity of at least ``threshold``.

    Each probing member looks up its keys in an inverted index. Candidates already in its group are skipped, so a group
    of near duplicates costs about one comparison per member.

    Args:
        members: Table with ``group`` (the id of a document the member is known to be connected to), ``size``,
            ``shared`` (its shingles that also occur in another set), ``keys`` and ``probes``. A pair is compared only
            if at least one of its members has ``probes`` set.

    Returns:
        One row per ``group`` that was merged into a group with a smaller id, with that id in ``joined``.
    """
    initial_groups = members["group"].to_numpy()
    groups = initial_groups.copy()
    sizes = members["size"].to_numpy()
    shingles = _RaggedArray.renumbered(members["shared"])
    keys = _RaggedArray.renumbered(members["keys"])
    members_by_key = keys.inverted()
    is_probe_shingle = np.zeros(len(shingles.items), bool)
    has_probed = np.zeros(len(members), bool)

    def meets_threshold(
        overlaps: np.ndarray, probe: int, candidates: np.ndarray
    ) -> np.ndarray:
        return (
            overlaps * threshold.denominator
            >= (sizes[probe] + sizes[candidates] - overlaps) * threshold.numerator
        )

    for probe in np.flatnonzero(members["probes"].to_numpy()):
        has_probed[probe] = True
        is_eligible = ~has_probed & (groups != groups[probe])
        if not is_eligible.any():
            continue
        candidates = np.flatnonzero(
            is_eligible
            & (np.bincount(members_by_key[keys[[probe]]], minlength=len(members)) > 0)
        )
        candidates = candidates[
            meets_threshold(
                np.minimum(shingles.lengths[probe], shingles.lengths[candidates]),
                probe,
                candidates,
            )
        ]
        is_probe_shingle[shingles[[probe]]] = True
        while len(candidates):
            batch, candidates = (
                candidates[:CANDIDATES_PER_STEP],
                candidates[CANDIDATES_PER_STEP:],
            )
            overlaps = np.add.reduceat(
                is_probe_shingle[shingles[batch]],
                lengths_to_offsets(shingles.lengths[batch])[:-1],
                dtype=np.int64,
            )
            matches = batch[meets_threshold(overlaps, probe, batch)]
            if len(matches):
                groups_to_merge = groups[[probe, *matches]]
                groups[np.isin(groups, groups_to_merge)] = groups_to_merge.min()
                candidates = candidates[groups[candidates] != groups[probe]]
        is_probe_shingle[shingles[[probe]]] = False

    merged_groups, first_indices = np.unique(
        initial_groups[groups != initial_groups], return_index=True
    )
    return pa.table(
        {
            "group": merged_groups,
            "joined": groups[groups != initial_groups][first_indices],
        }
    )
