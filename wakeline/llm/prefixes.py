"""Prefix-filter signatures built from token combinations, following Wang et al. (SIGMOD 2016).

Tokens are shingles with frequency counts, ordered from rare to frequent. A rare token is a
signature on its own. Frequent tokens are indexed in pairs and the most frequent in triples.
Combinations are formed only within a hash bucket (*lane*) of a frequency class, so their number
grows linearly with the set size. Two sets without a common signature share at most k - 1 tokens in
a bucket of k-token combinations. The prefix is extended until this bound rules out the required
overlap, so similar sets always share a signature.
"""

import math
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np

from wakeline.llm.arrays import mix64
from wakeline.llm.shingles import FREQUENCY_SHIFT

# Document frequencies above which tokens are indexed in pairs and in triples, respectively.
CLASS_FREQUENCIES = (16, 1024)


def _lanes_and_arity(level_size: int, threshold: Fraction) -> tuple[int, int]:
    """Return the bucket count and maximum combination size for sets of at least ``level_size``.

    Very small sets have too few tokens to use combinations.
    """
    n_buckets = max(1, math.ceil(level_size * (1 - threshold) / 2))
    max_extra_tokens = math.ceil(threshold * level_size) - 1
    arities = range(1, len(CLASS_FREQUENCIES) + 2)
    return n_buckets, max(
        k for k in arities if n_buckets * math.comb(k, 2) <= max_extra_tokens
    )


def prefix_signatures(
    shared_tokens: np.ndarray, set_size: int, threshold: Fraction
) -> list[int]:
    """Return the prefix signatures of a set with ``set_size`` tokens.

    ``shared_tokens`` holds the tokens that also occur in other sets, in ascending order. Two sets
    are matched at the level of the smaller one: its size rounded down to a power of two.
    """
    min_overlap = math.ceil(threshold * set_size)
    class_bounds = 4 * np.log2(CLASS_FREQUENCIES)
    token_classes = (
        1 + np.searchsorted(class_bounds, shared_tokens >> FREQUENCY_SHIFT)
    ).tolist()
    token_hashes = (mix64(shared_tokens.view("u8")) >> np.uint64(3)).tolist()
    signatures = set()
    for level in range(min_overlap.bit_length() - 1, set_size.bit_length()):
        n_buckets, max_arity = _lanes_and_arity(2**level, threshold)
        buckets = defaultdict(list)
        remaining_coverage = len(shared_tokens) - min_overlap + 1
        for token_class, token in zip(token_classes, token_hashes):
            if remaining_coverage <= 0:
                break
            arity = min(token_class, max_arity)
            bucket = buckets[arity, token % n_buckets]
            signatures.update(
                token + sum(combination)
                for combination in combinations(bucket, arity - 1)
            )
            remaining_coverage -= len(bucket) >= arity - 1
            bucket.append(token)
    return sorted(signatures)
