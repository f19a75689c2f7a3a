"""Find key boundaries that split a database table into partitions of similar size.

Product codes are concentrated in a few widely separated ranges, so Spark's equal-width JDBC
partitions would be heavily skewed. Cheap index seeks locate the non-empty ranges first. Rows are
then counted across many ranges in parallel, so no single connection scans the whole table.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

_SLICES = 16
_RANGES_PER_PART = 4


class KeyRange(NamedTuple):
    """An inclusive range of key values from `lowest` to `highest`."""

    lowest: int
    highest: int

    def slices(self) -> list["KeyRange"]:
        """Split the range into equal-width subranges."""
        width = (self.highest - self.lowest) // _SLICES + 1
        starts = range(self.lowest, self.highest + 1, width)
        return [
            KeyRange(start, min(start + width - 1, self.highest)) for start in starts
        ]


# Queries the database for an aggregate of the key (MIN or COUNT) over each range.
Probe = Callable[[str, Sequence[KeyRange]], Mapping[KeyRange, int | None]]


def find_balanced_split_points(
    probe: Probe, full_range: KeyRange, num_partitions: int
) -> list[int]:
    """Return the lower bound of every partition except the first, in ascending order.

    The number of probes depends on `num_partitions` and the width of `full_range`, not on the
    row count.
    """
    counts: dict[KeyRange, int] = {}
    ranges_to_split = [full_range]
    while ranges_to_split:
        counts.update(
            probe(
                "COUNT",
                _find_non_empty_slices(
                    probe, ranges_to_split, num_partitions * _RANGES_PER_PART
                ),
            )
        )
        target_size = sum(counts.values()) / num_partitions
        splittable = (
            key_range for key_range in counts if key_range.lowest < key_range.highest
        )
        ranges_to_split = [
            key_range for key_range in splittable if counts[key_range] > target_size / 2
        ]
        for key_range in ranges_to_split:
            del counts[key_range]
    # Assign each range to the partition that contains its middle row.
    lower_bounds, cumulative_rows = {}, 0
    for key_range, row_count in sorted(counts.items()):
        lower_bounds.setdefault(
            (cumulative_rows + row_count / 2) // target_size, key_range.lowest
        )
        cumulative_rows += row_count
    return list(lower_bounds.values())[1:]


def _find_non_empty_slices(
    probe: Probe, ranges: Sequence[KeyRange], min_slices: int
) -> list[KeyRange]:
    """Split ranges, dropping empty ones, until `min_slices` is reached or none can be split."""
    while True:
        min_keys = probe(
            "MIN", [subrange for key_range in ranges for subrange in key_range.slices()]
        ).items()
        ranges = [
            KeyRange(min_key, subrange.highest)
            for subrange, min_key in min_keys
            if min_key is not None
        ]
        if len(ranges) >= min_slices or all(
            lowest == highest for lowest, highest in ranges
        ):
            return ranges
