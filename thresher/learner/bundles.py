"""Feature bundling: combine several features into one joint code.

Accumulating rows into histogram cells dominates training time. Each row is therefore added once to the joint histogram
of a *bundle* of features, and the per-feature histograms are recovered as its marginal sums.
"""

import bisect
import math
from collections.abc import Iterable, Iterator, Mapping

import numpy as np

# Maps feature index to code count, ordered from the most to the least significant digit of the joint code.
Bundle = dict[int, int]


def bundle_features(code_counts: Mapping[int, int], max_cells: int) -> Iterator[Bundle]:
    """Greedily pack features, largest first, into bundles of at most ``max_cells`` cells; an oversized one stays alone."""
    remaining = sorted(code_counts, key=code_counts.get)
    while remaining:
        bundle = {}
        capacity = max_cells
        num_candidates = len(remaining)
        while num_candidates:
            feature = remaining.pop(num_candidates - 1)
            bundle[feature] = code_counts[feature]
            capacity //= code_counts[feature]
            num_candidates = bisect.bisect_right(
                remaining, capacity, key=code_counts.get
            )
        yield bundle


def cell_count(bundle: Bundle) -> int:
    return math.prod(bundle.values())


def joint_codes(digits: Iterable[tuple[np.ndarray, int]]) -> np.ndarray:
    """Combine (codes, code count) pairs into one mixed-radix code per row."""
    (joint, num_cells), *remaining = digits
    for codes, radix in remaining:
        num_cells *= radix
        joint = np.multiply(
            joint,
            radix,
            dtype=np.promote_types(joint.dtype, np.min_scalar_type(num_cells)),
        )
        joint += codes
    return joint
