"""Answer-level skipping: highly similar sets are grouped into families and delta-encoded against a common core.

A family's core contains the shingles found in a majority of its members. The overlaps between the core and another
family's members are computed once. Each member's overlaps are then derived by looking up only its delta: the
shingles it adds to or removes from the core.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from skyledger.llm.arrays import arrays_to_list_array, ranges, run_start_mask
from skyledger.llm.workers import map_batches

_FAMILY_COLUMNS = ("items", "sizes", "copies", "core", "changes", "change_counts")
_FAMILY_SCHEMA = """family long, items array<long>, sizes array<long>, copies array<long>, core array<long>,
    changes array<long>, change_counts array<long>, shingle array<long>, size array<long>, position array<long>"""
_MAX_SHINGLES_PER_FAMILY = 1_000_000


class _FamilyMember(NamedTuple):
    item: int
    size: int
    copies: int
    shared: np.ndarray


def build_families(
    sets_df: DataFrame, threshold: Fraction, family_size: int
) -> DataFrame:
    """Group sets with the same ``home`` key into families of at most ``family_size`` members.

    Range partitioning spreads a skewed key across tasks. The parallel arrays ``shingle``, ``size`` and ``position``
    hold the members' prefixes for prefix filtering: any set that meets the threshold with a member must contain at
    least one of these rarest shingles.
    """
    sort_cols = ("home", "size", "item")
    build_fn = partial(
        _build_family_batches, threshold=threshold, family_size=family_size
    )
    return map_batches(
        sets_df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols),
        build_fn,
        _FAMILY_SCHEMA,
    )


def compare_families(
    families_df: DataFrame, pairs_df: DataFrame, threshold: Fraction, count_links: bool
) -> DataFrame:
    """Return matches (item, links, root) within each family and between the candidate pairs (left, right)."""
    structs_df = families_df.select("family", struct(*_FAMILY_COLUMNS).alias("body"))
    within_df = structs_df.filter(F.size("body.items") > 1).select(
        col("body").alias("one"), lit(None).alias("other")
    )
    between_df = pairs_df.join(structs_df.toDF("left", "one"), "left").join(
        structs_df.toDF("right", "other"), "right"
    )
    compare_fn = partial(_compare_pairs, threshold=threshold, count_links=count_links)
    return map_batches(
        between_df.select("one", "other").union(within_df),
        compare_fn,
        "item long, links long, root long",
    )


def _build_family_batches(
    batches: Iterator[pa.RecordBatch], threshold: Fraction, family_size: int
) -> Iterator[pa.RecordBatch]:
    members, n_shingles, current_key = [], 0, None
    for batch in batches:
        families = []
        columns = (
            batch[name].to_pylist() for name in ("home", "item", "size", "copies")
        )
        for shared, key, item, size, copies in zip(batch["shared"], *columns):
            if members and (
                key != current_key
                or len(members) == family_size
                or n_shingles > _MAX_SHINGLES_PER_FAMILY
            ):
                families.append(_build_family_row(members, threshold))
                members, n_shingles = [], 0
            members.append(_FamilyMember(item, size, copies, shared.values.to_numpy()))
            n_shingles, current_key = n_shingles + size, key
        if families:
            yield _families_to_batch(families)
    if members:
        yield _families_to_batch([_build_family_row(members, threshold)])


def _families_to_batch(families: list[dict[str, np.ndarray]]) -> pa.RecordBatch:
    columns = {
        name: arrays_to_list_array([family[name] for family in families])
        for name in families[0]
    }
    return pa.record_batch(
        {"family": np.array([family["items"][0] for family in families]), **columns}
    )


def _build_family_row(
    members: list[_FamilyMember], threshold: Fraction
) -> dict[str, np.ndarray]:
    items, sizes, copies = (
        np.array(column, np.int64) for column in list(zip(*members))[:3]
    )
    shingles = np.concatenate([member.shared for member in members])
    unique_shingles, member_counts = np.unique(shingles, return_counts=True)
    core = unique_shingles[member_counts * 2 > len(members)]
    deltas = [
        np.setxor1d(member.shared, core, assume_unique=True) for member in members
    ]

    lengths = np.array([len(member.shared) for member in members])
    size = np.repeat(sizes, lengths)
    position = ranges(sizes - lengths, lengths)
    prefix_idx = np.flatnonzero(
        (size - position) * threshold.denominator >= size * threshold.numerator
    )
    prefix_idx = prefix_idx[
        np.lexsort((position[prefix_idx], size[prefix_idx], shingles[prefix_idx]))
    ]
    min_position_idx = prefix_idx[
        run_start_mask(shingles[prefix_idx], size[prefix_idx])
    ]
    return {
        "items": items,
        "sizes": sizes,
        "copies": copies,
        "core": core,
        "changes": np.concatenate(deltas),
        "change_counts": np.array([len(delta) for delta in deltas], np.int64),
        "shingle": shingles[min_position_idx],
        "size": size[min_position_idx],
        "position": position[min_position_idx],
    }


class _Family:
    """An in-memory family with an inverted index over its members' deltas from the core."""

    def __init__(self, body: pa.StructScalar):
        self.items, self.sizes, self.copies, self.core, self._changes, delta_counts = (
            body[name].values.to_numpy() for name in _FAMILY_COLUMNS
        )
        self._bounds = np.r_[0, np.cumsum(delta_counts)]
        self._signs = np.where(self._in_core(self._changes), -1, 1)
        self._members = np.repeat(np.arange(len(delta_counts)), delta_counts)
        self._by_shingle = np.argsort(self._changes)
        self._sorted_changes = self._changes[self._by_shingle]

    def changes_of(self, member_idx: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingles in which a member differs from the core, and their signs (1 added, -1 removed)."""
        member_slice = slice(self._bounds[member_idx], self._bounds[member_idx + 1])
        return self._changes[member_slice], self._signs[member_slice]

    def overlaps(self, shingles: np.ndarray, signs: np.ndarray) -> np.ndarray:
        """For each member, sum ``signs`` over the given shingles that the member contains."""
        starts = np.searchsorted(self._sorted_changes, shingles)
        lengths = np.searchsorted(self._sorted_changes, shingles, "right") - starts
        hits = self._by_shingle[ranges(starts, lengths)]
        adjustments = np.bincount(
            self._members[hits],
            self._signs[hits] * np.repeat(signs, lengths),
            len(self.items),
        )
        return signs[self._in_core(shingles)].sum() + adjustments.astype(np.int64)

    def _in_core(self, shingles: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.core, shingles, "right") > np.searchsorted(
            self.core, shingles
        )


def _compare_pairs(
    batches: Iterator[pa.RecordBatch], threshold: Fraction, count_links: bool
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        matches = []
        for left_struct, right_struct in zip(batch["one"], batch["other"]):
            left = _Family(left_struct)
            right = _Family(right_struct) if right_struct.is_valid else left
            smaller, larger = sorted(
                (left, right), key=lambda family: len(family.items)
            )
            matches.append(
                _compare_family_pair(smaller, larger, threshold, count_links)
            )
        yield pa.record_batch(
            [np.concatenate(column) for column in zip(*matches)],
            ["item", "links", "root"],
        )


def _compare_family_pair(
    left: _Family, right: _Family, threshold: Fraction, count_links: bool
) -> tuple[np.ndarray, ...]:
    """Return the matched items, the number of rows each one matches, and the root of each one's local component."""
    left_offset = len(right.items)
    items = right.items if left is right else np.concatenate([right.items, left.items])
    link_counts = np.zeros(len(items), np.int64)
    root = np.arange(len(items))
    core_overlaps = right.overlaps(left.core, np.ones(len(left.core), np.int64))

    for member_idx, size in enumerate(left.sizes):
        overlaps = core_overlaps + right.overlaps(*left.changes_of(member_idx))
        is_match = (
            overlaps * threshold.denominator
            >= (size + right.sizes - overlaps) * threshold.numerator
        )
        neighbours = np.flatnonzero(
            is_match[:member_idx] if left is right else is_match
        )
        if not len(neighbours):
            continue
        item_idx = member_idx if left is right else left_offset + member_idx
        link_counts[item_idx] += right.copies[neighbours].sum()
        link_counts[neighbours] += left.copies[member_idx]
        merge_mask = np.zeros(len(items), bool)
        merge_mask[root[neighbours]] = True
        root[merge_mask[root]] = root[item_idx]
        if not count_links and (root == root[0]).all():
            break
    has_links = link_counts > 0
    return items[has_links], link_counts[has_links], items[root[has_links]]
