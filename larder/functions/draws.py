"""Pseudorandom values derived from a key and a seed, so task retries are deterministic.

Different salts produce independent values, even with the same seed.
"""

from larder.functions.text import string_literal


def random_long(key: str, salt: str, seed: int) -> str:
    """Return SQL for a uniformly distributed 64-bit integer."""
    return f"xxhash64({string_literal(salt)}, {seed}L, {key})"


def random_uniform(key: str, salt: str, seed: int) -> str:
    """Return SQL for a uniformly distributed double in [0, 1)."""
    return f"(shiftrightunsigned({random_long(key, salt, seed)}, 11) / {2**53}D)"


def bootstrap_weight(key: str, resample: int, seed: int) -> str:
    """Return SQL for the number of times a row is selected when sampling with replacement.

    The bits of one hash provide 16 Bernoulli trials with probability 1/16 each. Their sum has
    mean 1 and approximates the Poisson distribution expected for a very large table.
    """
    hash_expr = random_long(key, f"resample {resample}", seed)
    shifted_hashes = (
        f"shiftrightunsigned({hash_expr}, {bits})" for bits in (0, 16, 32, 48)
    )
    return f"tinyint(bit_count({' & '.join(shifted_hashes)}))"
