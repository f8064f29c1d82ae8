"""Tests that training rows reach Python in Arrow batches of a few megabytes, regardless of partition size."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from featurelab.functions.optimizers import Sgd, TrainingState
from featurelab.operators import mini_batch, passes
from featurelab.operators.examples import TrainingSet
from featurelab.plans import retraining
from featurelab.sources.models import load_network

FEATURES = [f"x{i}" for i in range(12)]


@pytest.fixture
def network(spark, small_data):
    return load_network(spark, small_data, "churn_mlp")


@pytest.fixture
def table(spark):
    """Return a training DataFrame that is about 22 MB once packed."""
    feature_exprs = [
        f"double((id + {i}) % 7) AS {name}" for i, name in enumerate(FEATURES)
    ]
    return spark.range(200_000).selectExpr("id", *feature_exprs, "int(id % 2) AS label")


@pytest.fixture
def batch_bytes(monkeypatch):
    """Force all rows into one task and record the size of every Arrow batch sent to Python in each epoch."""
    sizes = []
    original_train_epoch = mini_batch.MiniBatches.train_epoch

    def measure_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    def train_epoch_spy(batches, *args):
        sizes.extend(
            row.size
            for row in batches.blocks.mapInArrow(
                measure_batch_sizes, "size bigint"
            ).collect()
        )
        return original_train_epoch(batches, *args)

    monkeypatch.setattr(passes, "MIN_TASK_VALUES", passes.MAX_TASK_VALUES)
    monkeypatch.setattr(mini_batch.MiniBatches, "train_epoch", train_epoch_spy)
    return sizes


def test_feature_file_training_bounds_arrow_batch_size(
    spark, table, network, batch_bytes, tmp_path
):
    table.drop("id").write.csv(features_path := str(tmp_path / "features"))
    retraining.retrain_on_feature_file(
        spark, features_path, len(FEATURES), network, tmp_path / "model", epochs=1
    )
    assert max(batch_bytes) < 10e6 and sum(batch_bytes) > 22e6


def test_grouped_training_bounds_arrow_batch_size(
    table, network, batch_bytes, tmp_path
):
    training_set = TrainingSet.fit(table, FEATURES, "label")
    state = TrainingState.start(network, Sgd(0.01))
    retraining.train_dense(training_set, state, F.sqrt("id"), "id", tmp_path, epochs=1)
    assert max(batch_bytes) < 10e6 and sum(batch_bytes) > 22e6


def test_retrain_and_evaluate_bounds_arrow_batch_size(
    table, network, batch_bytes, tmp_path
):
    retraining.retrain_and_evaluate(
        TrainingSet.fit(table, FEATURES, "label"), "id", network, tmp_path, epochs=1
    )
    assert max(batch_bytes) < 10e6 and sum(batch_bytes) > 22e6


def test_groups_are_cached_in_buffers_under_half_a_heap_region(table):
    training_set = TrainingSet.fit(table, FEATURES, "label")
    with mini_batch.mini_batches(
        training_set,
        mini_batch.assign_hash_groups("id", training_set.fitted_rows),
        "id",
        10,
    ) as batches:
        assert batches.blocks.count() == 200
        cache = batches.blocks._jdf.queryExecution().withCachedData().cacheBuilder()
        cached_bytes = cache.sizeInBytesStats().value()
        num_buffers = cache.cachedColumnBuffers().count()
    assert cached_bytes > 22e6 and cached_bytes / num_buffers < 2**19
