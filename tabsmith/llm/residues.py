"""Exact inner products of whole-number vectors by matrix products modulo small primes.

Modulo a prime near 1,000 every component lies within 510 of zero, so a float32 product over 64
components stays below 2 ** 24 and is exact in any order of summation.  Products modulo
several primes give back the signed score by the Chinese remainder theorem.  Scores that a
float32 holds exactly need no primes: no partial sum passes the product of the two lengths.
"""

from __future__ import annotations

import numpy as np

PRIMES = (1021, 1019, 1013, 1009, 997, 991)
#: Components multiplied in one go: 64 * 510 ** 2 < 2 ** 24.
COMPONENTS = 64
#: Below this, float32 products of whole numbers are exact.
PLAIN_SCORE = 2**24
#: Largest score that all primes together can tell from its negative.
MOST_SCORE = 5 * 10**17


def primes_for(most_score: int) -> tuple[int, ...]:
    """The fewest primes that tell apart all scores from ``-most_score`` to ``most_score``."""
    product, n = 1, 0
    while product <= 2 * most_score and n < len(PRIMES):
        product *= PRIMES[n]
        n += 1
    return PRIMES[:n]


def primes_within(most_square: int) -> tuple[int, ...]:
    """Primes for vectors whose squared length is at most ``most_square``; none if plain products are exact."""
    return () if most_square < PLAIN_SCORE else primes_for(most_square)


def residues(matrix: np.ndarray, primes: tuple[int, ...]) -> list[np.ndarray]:
    """One float32 matrix for each prime, with residues around zero; without primes the matrix itself."""
    if not primes:
        return [matrix.astype(np.float32)]
    return [((matrix + p // 2) % p - p // 2).astype(np.float32) for p in primes]


def inner_products(left: list[np.ndarray], right: list[np.ndarray], primes: tuple[int, ...]) -> np.ndarray:
    """Scores of every row of ``left`` with every row of ``right``, from their residues."""
    if not primes:
        return (left[0] @ right[0].T).astype(np.int64)
    total, product = np.zeros((len(left[0]), len(right[0])), np.int64), 1
    for prime, a, b in zip(primes, left, right, strict=True):
        rest = -total
        for at in range(0, a.shape[1], COMPONENTS):
            rest += (a[:, at : at + COMPONENTS] @ b[:, at : at + COMPONENTS].T).astype(np.int64)
        total += product * (rest % prime * pow(product, -1, prime) % prime)
        product *= prime
    return np.where(total > product // 2, total - product, total)
