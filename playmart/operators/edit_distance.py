"""An exact edit-distance join that avoids all-pairs comparison within a group.

If a string is split into k + 1 segments, k edits leave at least one segment intact and near its
original position. Joining on equal segments therefore yields the candidate pairs, and only those
are compared in full. The probe positions follow Li et al., "Pass-Join" (VLDB 2011).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, levenshtein

from playmart.operators.joins import lookup
from playmart.sources.scratch import materialize

MAX_DIRECT_COMPARISONS = 128

# (change in string length, segment index, shift from the segment's original position)
SegmentPosition = tuple[int, int, int]


def edit_distance_join(
    left: DataFrame,
    left_col: str,
    right: DataFrame,
    right_col: str,
    keys: Sequence[str],
    max_edits: int,
    max_direct_comparisons: int = MAX_DIRECT_COMPARISONS,
) -> DataFrame:
    """Return distinct pairs with equal `keys` and an edit distance (`edits`) up to `max_edits`.

    An edit inserts, deletes or replaces one code point. Keys with at most `max_direct_comparisons`
    rows in `right` are compared directly, which is cheaper than splitting strings into segments.
    """
    frequent_keys = materialize(
        right.groupBy(*keys)
        .count()
        .filter(col("count") > max_direct_comparisons)
        .select(*keys)
    )
    pairs = lookup(left, lookup(right, frequent_keys, keys, "left_anti"), keys)
    if not frequent_keys.isEmpty():
        frequent_left, frequent_right = (
            lookup(side, frequent_keys, keys, "left_semi") for side in (left, right)
        )
        index_positions = [(0, segment, 0) for segment in range(max_edits + 1)]
        segment_index = _with_signatures(
            frequent_right, right_col, index_positions, max_edits + 1
        )
        probes = _with_signatures(
            frequent_left, left_col, _probe_positions(max_edits), max_edits + 1
        )
        # Frequent segments have a high join fan-out, so use far fewer rows per salt.
        segment_matches = lookup(
            probes, segment_index, ["_signature", *keys], rows_per_salt=500
        )
        pairs = pairs.unionByName(segment_matches.drop("_signature"))
    with_distance = pairs.withColumn(
        "edits", levenshtein(left_col, right_col, max_edits)
    )
    return with_distance.filter(col("edits") >= 0).distinct()


def _with_signatures(
    df: DataFrame, text_col: str, positions: list[SegmentPosition], num_segments: int
) -> DataFrame:
    """Emit one row per position, with a hash of the original length, segment and substring."""
    position_structs = ", ".join(f"struct{position}" for position in positions)
    exploded = df.selectExpr(
        "*", f"inline(array({position_structs})) AS (_growth, _segment, _shift)"
    )
    length = f"(length(`{text_col}`) - _growth)"
    start, end = (
        f"{length} * {n} div {num_segments}" for n in ("_segment", "(_segment + 1)")
    )
    substring = f"substring(`{text_col}`, {start} + _shift + 1, {end} - {start})"
    signature = expr(f"xxhash64({length}, _segment, {substring}) AS _signature")
    return exploded.select(*df.columns, signature)


def _probe_positions(max_edits: int) -> list[SegmentPosition]:
    """List the positions to probe for an intact segment in an edited string.

    Some intact segment i has at most i edits before it and at most `max_edits` - i after it.
    """
    return [
        (length_diff, segment, shift)
        for length_diff in range(-max_edits, max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]
