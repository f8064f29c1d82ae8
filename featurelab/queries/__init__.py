"""Predefined queries over a directory of standard tables, each a function of `(spark, data_dir)`.

Queries that write output also take `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. The `*_sql` modules provide equivalent DuckDB SQL, which the tests use
as a reference.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from featurelab.queries import (
    churn_training,
    exports,
    predictions,
    profiles,
    scores,
    shards,
    streams,
)

MODULES = (exports, profiles, shards, scores, predictions, churn_training, streams)


def get_queries_by_name() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
