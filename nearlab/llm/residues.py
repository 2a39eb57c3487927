"""Exact integer matrix multiplication in single precision, using a residue number system.

Both matrices are reduced modulo a few small primes. The float32 product for each prime is exact because every sum fits
in the 24-bit significand. The signed integers are then reconstructed with the Chinese remainder theorem.
"""

from __future__ import annotations

import numpy as np

# A symmetric residue has magnitude at most prime / 2, so a sum of 256 residue products stays below 2^24.
PRIMES = [
    n for n in range(511, 2, -2) if all(n % divisor for divisor in range(3, n, 2))
]
_COLUMNS_PER_CHUNK = 256
_MAX_SAFE_INT64 = 2.0**62
_ROUNDING_MARGIN = 1 + 1e-9


def exact_inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute exact inner products between the rows of `a` and `b`, both integer-valued float64 matrices.

    Uses only as many primes as the row norms require. The result holds int64 values, or Python integers if int64
    could overflow.
    """
    upper_bound = float(
        np.linalg.norm(a, axis=1).max()
        * np.linalg.norm(b, axis=1).max()
        * _ROUNDING_MARGIN
    )
    products = np.zeros(
        (len(a), len(b)), np.int64 if upper_bound < _MAX_SAFE_INT64 else object
    )
    modulus = 1
    for prime in PRIMES:
        if modulus > 2 * upper_bound:
            return products
        # Each prime adds one mixed-radix digit. The digits are signed, so no separate sign correction is needed.
        residual = _product_modulo(a, b, prime) - _symmetric_remainder(products, prime)
        products += (
            _symmetric_remainder(residual * pow(modulus, -1, prime), prime) * modulus
        )
        modulus *= prime
    raise OverflowError("the products may exceed the product of all primes")


def _product_modulo(a: np.ndarray, b: np.ndarray, prime: int) -> np.ndarray:
    left, right = (
        _symmetric_remainder(np.fmod(matrix, prime).astype(np.int32), prime).astype(
            np.float32
        )
        for matrix in (a, b)
    )
    total = np.zeros((len(a), len(b)), np.int32)
    for start in range(0, a.shape[1], _COLUMNS_PER_CHUNK):
        columns = slice(start, start + _COLUMNS_PER_CHUNK)
        total = _symmetric_remainder(
            total + (left[:, columns] @ right[:, columns].T).astype(np.int32), prime
        )
    return total


def _symmetric_remainder(values: np.ndarray, prime: int) -> np.ndarray:
    """Return the residues modulo `prime` with the smallest absolute value."""
    return values - (values + prime // 2) // prime * prime
