"""MinHash signatures over word shingles, and Bayesian pruning of candidate pairs."""

import itertools
import math

import numpy as np

from tonemill.llm.batches import HASH_MULTIPLIERS, mark_run_starts, mix64
from tonemill.llm.words import TokenizedTexts

SHINGLES_AT_ONCE = 1 << 16
HASHES_PER_ROUND = 32


def compute_signatures(
    words: TokenizedTexts, shingle_size: int, n_hashes: int
) -> np.ndarray:
    """Return a MinHash signature per text, keeping 16 low-order bits of each of the ``n_hashes`` minimums."""
    text_ids, starts, lengths = words.windows(shingle_size)
    word_hashes, shingles = words.hashes(), np.zeros(len(starts), np.uint64)
    for offset in range(shingle_size):
        shingles = shingles * HASH_MULTIPLIERS[0] + word_hashes.take(
            starts + offset, mode="clip"
        ) * (offset < lengths)
    shingles = mix64(shingles).astype(np.uint32) | 1
    factors = mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1

    min_hashes = np.full(
        (len(words.counts), n_hashes), np.iinfo(np.uint32).max, np.uint32
    )
    for chunk_start in range(0, len(shingles), SHINGLES_AT_ONCE):
        chunk = slice(chunk_start, chunk_start + SHINGLES_AT_ONCE)
        run_starts = np.flatnonzero(mark_run_starts(text_ids[chunk]))
        chunk_mins = np.stack(
            [
                np.minimum.reduceat(shingles[chunk] * factor, run_starts)
                for factor in factors
            ],
            axis=1,
        )
        rows = text_ids[chunk][run_starts]
        min_hashes[rows] = np.minimum(min_hashes[rows], chunk_mins)
    return (min_hashes >> 1).astype(np.uint16)


def posterior_above_threshold(threshold: float, n_compared: int) -> list[float]:
    """Return P(similarity >= threshold | ``m`` of ``n_compared`` hashes match), indexed by ``m``.

    Under a uniform prior the posterior is Beta(m + 1, n - m + 1), whose upper tail at the threshold
    equals P(Binomial(n + 1, threshold) <= m).
    """
    n = n_compared + 1
    terms = (
        math.comb(n, m) * threshold**m * (1 - threshold) ** (n - m) for m in range(n)
    )
    return list(itertools.accumulate(terms))


def required_matches(
    threshold: float, tolerance: float, n_hashes: int
) -> dict[int, int]:
    """Map each round's cumulative hash count to the minimum matches for a posterior of at least ``tolerance``."""
    round_ends = [*range(HASHES_PER_ROUND, n_hashes, HASHES_PER_ROUND), n_hashes]
    return {
        n: min(
            n, sum(prob < tolerance for prob in posterior_above_threshold(threshold, n))
        )
        for n in round_ends
    }


def prune_candidate_pairs(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    required: dict[int, int],
) -> tuple[np.ndarray, np.ndarray]:
    """Compare signatures in rounds, dropping a pair as soon as it has fewer matches than ``required``."""
    matches, start = np.zeros(len(left), np.int64), 0
    for end, min_matches in required.items():
        round_hashes = signatures[:, start:end]
        matches += np.count_nonzero(round_hashes[left] == round_hashes[right], axis=1)
        is_candidate = matches >= min_matches
        left = left[is_candidate]
        right = right[is_candidate]
        matches = matches[is_candidate]
        start = end
    return left, right
