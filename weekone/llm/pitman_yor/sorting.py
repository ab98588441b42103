"""Sort and factorize hashes several times faster than ``argsort`` and ``unique``."""

import numpy as np

from weekone.llm.common.arrays import GOLDEN_RATIO_64, run_start_mask


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort uint64 keys in ascending order and return them with their original indices.

    NumPy's ``sort`` is much faster than ``argsort``, so each index is packed into the low bits of
    its key. A second sort is needed only if keys differ in those bits alone.
    """
    index_mask = np.uint64(2 ** len(keys).bit_length() - 1)
    packed = keys & ~index_mask | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    order = (packed & index_mask).view(np.int64)
    sorted_keys = keys[order]
    if (sorted_keys[1:] >= sorted_keys[:-1]).all():
        return sorted_keys, order
    fixup_order = np.argsort(sorted_keys, kind="stable")
    return sorted_keys[fixup_order], order[fixup_order]


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct hash, and codes mapping every hash to that array."""
    sorted_hashes, order = sort_with_indices(hashes * GOLDEN_RATIO_64)
    is_first = run_start_mask(sorted_hashes)
    codes = np.empty(len(hashes), np.int64)
    codes[order] = np.cumsum(is_first) - 1
    return order[is_first], codes
