"""Sort the anchor suffixes of many buckets in one batch and find the unique windows.

Suffixes are compared by binary searching prefix hashes for their longest common prefix (LCP), then
comparing the next byte. The final order is verified against the raw bytes, and the sort is retried
with a new base if a hash collision corrupted it.
"""

from __future__ import annotations

import numpy as np

from wordgrove.llm.kernels.batches import run_offsets

MODULUS = 2**31 - 1


class SuffixSorter:
    """Merge-sorts suffixes using polynomial hashes, retrying with a new base on collision."""

    def __init__(self, modulus: int = MODULUS) -> None:
        self.collisions = 0
        self._modulus = modulus
        self._draw_base()

    def sort(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        buckets: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort the suffixes ``data[start:end]`` within each run of equal bucket ids.

        Returns the sort order and the LCP array: each sorted suffix's common prefix length with
        its predecessor, or -1 at the start of a bucket.
        """
        bucket_offsets = run_offsets(buckets)
        successors = np.flatnonzero(buckets[1:] == buckets[:-1]) + 1
        while True:
            find_lcp = self._extension_finder(data, starts, ends)

            def compare(a: np.ndarray, b: np.ndarray, find_lcp=find_lcp) -> np.ndarray:
                prefix_length = find_lcp(a, b)
                return _byte_at(data, starts[a] + prefix_length, ends[a]) - _byte_at(
                    data, starts[b] + prefix_length, ends[b]
                )

            order = _merge_sort(bucket_offsets, compare)
            a, b = order[successors - 1], order[successors]
            lcp = np.full(len(order), -1)
            lcp[successors] = find_lcp(a, b)
            if _verify_suffix_order(
                data.tobytes(), starts[a], ends[a], starts[b], ends[b], lcp[successors]
            ):
                return order, lcp
            self.collisions += 1
            self._draw_base()

    def _draw_base(self) -> None:
        self._base = int(
            np.random.default_rng(self.collisions).integers(256, self._modulus)
        )
        self._powers = np.ones(1, np.int64)

    def _extension_finder(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        modulus = self._modulus
        while len(self._powers) <= len(data):
            multiplier = pow(self._base, len(self._powers), modulus)
            self._powers = np.append(self._powers, self._powers * multiplier % modulus)
        powers = self._powers
        prefix_hashes = np.zeros(len(data) + 1, np.int64)
        np.cumsum(data * powers[: len(data)], out=prefix_hashes[1:])

        def find_lcp(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            i, j = starts[a], starts[b]
            prefix_i = prefix_hashes[i]
            prefix_j = prefix_hashes[j]
            scale_i = powers[i]
            scale_j = powers[j]
            low = np.zeros(len(i), np.int64)
            high = np.minimum(ends[a] - i, ends[b] - j)
            while (low < high).any():
                length = (low + high + 1) >> 1
                hash_i = (prefix_hashes[i + length] - prefix_i) % modulus * scale_j
                hash_j = (prefix_hashes[j + length] - prefix_j) % modulus * scale_i
                is_equal = (hash_i - hash_j) % modulus == 0
                low = np.where(is_equal, length, low)
                high = np.where(is_equal, high, length - 1)
            return low

        return find_lcp


def unique_windows(
    sorter: SuffixSorter,
    data: np.ndarray,
    offsets: np.ndarray,
    anchors: np.ndarray,
    buckets: np.ndarray,
    window_size: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Find each segment's runs of windows that occur in no other segment of its bucket.

    The window starting ``shift`` bytes before an anchor is a duplicate if another anchor matches
    that many bytes backwards and the remainder forwards, which puts both in the same run of both
    sort orders. Returns segment indices, each paired with a position in that segment where a run
    of unique windows starts or ends.
    """
    n = len(anchors)
    anchor_offsets = offsets[:-1] + anchors
    forward_order, forward_lcp = sorter.sort(data, anchor_offsets, offsets[1:], buckets)
    backward_order, backward_lcp = sorter.sort(
        data[::-1], len(data) - anchor_offsets, len(data) - offsets[:-1], buckets
    )
    backward_ranks = np.argsort(backward_order)[forward_order]
    max_shift = anchors[forward_order]
    min_shift = window_size - (offsets[1:] - anchor_offsets)[forward_order]
    is_unique = np.zeros((anchors.max() + 3, n), bool)
    for shift in range(min_shift.min(), max_shift.max() + 1):
        ranks = np.flatnonzero((min_shift <= shift) & (shift <= max_shift))
        group_ids = np.cumsum(forward_lcp < window_size - shift)[ranks] * (n + 1)
        group_ids += np.cumsum(backward_lcp < shift)[backward_ranks[ranks]]
        group_order = np.argsort(group_ids, kind="stable")
        runs = run_offsets(group_ids[group_order])
        is_unique[shift + 1, ranks[group_order[runs[:-1][np.diff(runs) == 1]]]] = True
    shifts, ranks = np.nonzero(is_unique[1:] != is_unique[:-1])
    return forward_order[ranks], max_shift[ranks] - shifts + 1


def _merge_sort(offsets: np.ndarray, compare) -> np.ndarray:
    """Merge-sort each run bottom-up, ranking items in the sibling block by binary search."""
    order = np.arange(offsets[-1])
    start = np.repeat(offsets[:-1], np.diff(offsets))
    end = np.repeat(offsets[1:], np.diff(offsets))
    pos, width = order - start, 1
    while width <= pos.max():
        block = pos // width
        sibling_start = np.minimum(start + (block ^ 1) * width, end)
        low = sibling_start.copy()
        high = np.minimum(sibling_start + width, end)
        while (active := np.flatnonzero(low < high)).size:
            mid = (low[active] + high[active]) >> 1
            # On a tie, the item from the left block comes first.
            precedes = compare(order[mid], order[active]) < (block[active] & 1)
            low[active[precedes]], high[active[~precedes]] = (
                mid[precedes] + 1,
                mid[~precedes],
            )
        merged_pos = (
            start + (block >> 1) * 2 * width + pos % width + low - sibling_start
        )
        order = order[np.argsort(merged_pos, kind="stable")]
        width = 2 * width
    return order


def _byte_at(data: np.ndarray, pos: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return np.where(
        pos < ends, data[np.minimum(pos, len(data) - 1)].astype(np.int16), -1
    )


def _verify_suffix_order(text: bytes, *pair_columns: np.ndarray) -> bool:
    """Return whether adjacent suffixes share their hash-derived LCP and are correctly ordered."""
    return all(
        text[a : a + n] == text[b : b + n]
        and text[a + n : a_end] <= text[b + n : b_end]
        for a, a_end, b, b_end, n in zip(*(column.tolist() for column in pair_columns))
    )
