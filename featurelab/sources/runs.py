"""Checkpoint locations for restartable training runs.

The folder name is a digest of the run's data, initial model and settings. A restarted run resumes from
its own checkpoints; a run with different inputs starts from scratch in a sibling folder.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelab.functions.network import Network
from featurelab.functions.sqltext import quoted
from featurelab.sources.storage import join


class Fingerprint(NamedTuple):
    """A table's row count and order-independent checksum."""

    rows: int
    checksum: int

    @staticmethod
    def of(row_count: int, hash_sum: Decimal | None) -> Fingerprint:
        """Build a fingerprint from a row count and the result of `checksum`, which is null for an empty table."""
        return Fingerprint(row_count, int(hash_sum or 0))


def checksum(columns: Sequence[str]) -> Column:
    """Return an order-independent checksum aggregate that is additive over disjoint sets of rows."""
    return F.sum(F.xxhash64(*map(quoted, columns)).cast("decimal(28, 0)")).alias(
        "checksum"
    )


def fingerprint(df: DataFrame) -> Fingerprint:
    return Fingerprint.of(*df.agg(F.count("*"), checksum(df.columns)).collect()[0])


def run_digest(network: Network, *settings: object) -> str:
    """Return a digest that identifies a run by its initial `network` and the repr of its `settings`."""
    return hashlib.sha256(
        repr((network.layers, settings)).encode() + network.weights.tobytes()
    ).hexdigest()[:16]


def get_run_folder(root: str, network: Network, *settings: object) -> str:
    """Return the run's checkpoint folder under `root`."""
    return join(root, "runs", run_digest(network, *settings))
