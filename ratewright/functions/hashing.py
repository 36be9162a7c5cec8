"""Deterministic policy id hashing, independent of row order, partitioning and retries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import conv, expr, shiftright, substring

from ratewright.functions.literals import literal
from ratewright.settings import NUM_FOLDS, SEED


def policy_digest(purpose: str, seed: int = SEED) -> Column:
    """Return the hexadecimal MD5 digest of ``purpose:seed:policy_id``.

    ``purpose`` salts the digest. If sampling and splitting shared a digest, the low values
    selected by a sample would all fall in the training set.
    """
    salt = literal(f"{purpose}:{seed}:")
    return expr(f"md5(concat({salt}, coalesce(string(policy_id), '')))")


def assign_fold(num_folds: int = NUM_FOLDS, seed: int = SEED) -> Column:
    """Assign each policy a fold from 1 to ``num_folds`` using the first 32 bits of its digest."""
    hash_prefix = conv(substring(policy_digest("split", seed), 1, 8), 16, 10).cast(
        "bigint"
    )
    return (shiftright(hash_prefix * num_folds, 32) + 1).cast("int")


def is_train(num_folds: int = NUM_FOLDS, seed: int = SEED) -> Column:
    """Return whether the policy is in the training set, which is every fold except the last."""
    # Hex digests sort in numeric order, and comparing strings is much cheaper than converting them.
    last_fold_start = (1 << 32) - (1 << 32) // num_folds
    return policy_digest("split", seed) < f"{last_fold_start:08x}"
