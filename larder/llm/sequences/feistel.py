"""A keyed permutation of an integer range of any size, computed independently for each index.

A balanced Feistel network permutes the smallest domain of even bit width that covers the range.
Out-of-range outputs are permuted again until they are in range (cycle-walking), which takes fewer
than four iterations on average. See Black and Rogaway, "Ciphers with Arbitrary Finite Domains",
CT-RSA 2002. It is intended for shuffling, not for cryptographic use.
"""

import hashlib

import numpy as np

from larder.llm.support.words import splitmix64


def permute(indices: np.ndarray, domain_size: int, key: str) -> np.ndarray:
    """Map `indices` through the permutation of `range(domain_size)` determined by `key`."""
    if len(indices) and not 0 <= indices.min() <= indices.max() < domain_size:
        raise ValueError(f"only numbers from 0 to {domain_size - 1} can be permuted")
    half_bits = np.uint64(max((domain_size - 1).bit_length() + 1, 2) // 2)
    mask = (np.uint64(1) << half_bits) - np.uint64(1)
    subkeys = np.frombuffer(hashlib.sha512(key.encode()).digest(), "<u8")
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left = values[pending] >> half_bits
        right = values[pending] & mask
        for subkey in subkeys:
            left, right = right, left ^ (splitmix64(right ^ subkey) & mask)
        values[pending] = (left << half_bits) | right
        pending = pending[values[pending] >= domain_size]
    return values.astype(np.int64)
