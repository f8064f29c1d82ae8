"""Save and load models as tables.

A model folder contains `model_layers`, `model_weights` and, for a text model, `token_embeddings`.
Training output has the same layout as its input, plus `optimizer_state` and, for a tabular model,
its `scaling` and recipe, so any saved model can be used for scoring or further training. The
`model.json` manifest records the optimizer and the update count. It marks the model as incomplete
while any table is being written, and loading an incomplete model raises an error.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from featurelab.functions.network import (
    ACTIVATIONS,
    Layer,
    Network,
    unpack_parameters,
    weight_count,
)
from featurelab.functions.optimizers import OPTIMIZERS, Optimizer, TrainingState
from featurelab.recipe import Recipe
from featurelab.sources.storage import (
    create_arrow_table,
    exists,
    join,
    create_local_df,
    read_text,
    write_small_table,
    write_table,
    write_text,
)
from featurelab.sources.tables import SCHEMAS, read_table, table_path

MANIFEST_FILE = "model.json"

OPTIMIZER_SCHEMA = """
    slot string, step bigint, layer int, param string, row_index int, weights array<double>"""

# The kind of a text model's first layer, by whether the model is keyed.
EMBEDDING_KINDS = {False: "embedding", True: "keyed_embedding"}

# Capped because dense weights are sent to every task and their gradients are collected.
MAX_DENSE_WEIGHTS = 8_000_000


class TextModel(NamedTuple):
    """Mean-pooled token embeddings followed by a single sigmoid unit, the `head`.

    `embeddings` has one row (`token`, `vector`) for each token from 0 to `vocabulary` - 1. A `keyed`
    model has the same row count but allows arbitrary non-negative ids, such as token pair ids.
    """

    embeddings: DataFrame
    vocabulary: int
    head: Network
    keyed: bool = False

    @property
    def width(self) -> int:
        return self.head.n_in

    @property
    def layers(self) -> tuple[Layer, ...]:
        return (
            Layer(
                0, EMBEDDING_KINDS[self.keyed], self.vocabulary, self.width, "linear"
            ),
            Layer(1, "mean_pool", self.width, self.width, "linear"),
            *self.head.layers,
        )


def load_network(spark: SparkSession, folder: str, name: str) -> Network:
    """Load a model that has only dense layers."""
    return _load_dense(spark, folder, name, _load_layers(spark, folder, name))


def load_text_model(
    spark: SparkSession, folder: str, name: str, keyed: bool = False
) -> TextModel:
    """Load a model with an embedding layer, mean pooling and one sigmoid unit. Embeddings remain a DataFrame.

    A keyed model requires an explicit `keyed=True`, since it is incompatible with the token ids of ordinary examples.
    """
    layers = _load_layers(spark, folder, name)
    architecture = [(layer.kind, layer.activation) for layer in layers]
    expected = [
        (EMBEDDING_KINDS[keyed], "linear"),
        ("mean_pool", "linear"),
        ("dense", "sigmoid"),
    ]
    if architecture != expected or layers[-1].n_out != 1:
        raise ValueError(
            f"{name} is not {'a keyed' if keyed else 'an'} embedding, a mean pool and one sigmoid unit"
        )
    embeddings = read_table(spark, folder, "token_embeddings").select("token", "vector")
    vocab_size = embeddings.count() if keyed else vocabulary_size(embeddings)
    if vocab_size != layers[0].n_in:
        raise ValueError(
            f"{name} needs {layers[0].n_in} embeddings, but has {vocab_size}"
        )
    return TextModel(
        embeddings, vocab_size, _load_dense(spark, folder, name, layers[-1:]), keyed
    )


def save_text_model(model: TextModel, folder: str) -> TextModel:
    """Save a text model without optimizer state, and return a copy backed by the saved embeddings."""
    with saving(model.embeddings.sparkSession, model.head, folder, model.layers):
        return model._replace(
            embeddings=write_table(
                model.embeddings, table_path(folder, "token_embeddings")
            )
        )


def vocabulary_size(embeddings: DataFrame) -> int:
    """Return the row count of an embedding matrix, whose token ids must be contiguous from 0."""
    num_rows, min_token, max_token = embeddings.selectExpr(
        "count(*)", "min(token)", "max(token)"
    ).collect()[0]
    if num_rows and (min_token, max_token) != (0, num_rows - 1):
        raise ValueError(
            f"{num_rows} embeddings are numbered {min_token} to {max_token}, not 0 to {num_rows - 1}"
        )
    return num_rows


@contextmanager
def saving(
    spark: SparkSession,
    model: Network | TrainingState,
    folder: str,
    layers: Sequence[Layer] | None = None,
) -> Iterator[None]:
    """Save a network or training state, marking it complete after the `with` block writes any additional tables.

    If the network is part of a larger model, `layers` lists all of that model's layers. Overwrites a
    previous version of the same model, but raises if the folder contains a different model.
    """
    state = model if isinstance(model, TrainingState) else None
    network = state.network if state else model
    _require_no_other_model(spark, folder, network.name)
    write_text(
        spark,
        join(folder, MANIFEST_FILE),
        json.dumps({"name": network.name, "complete": False}),
    )
    tables = {
        "model_layers": layers or network.layers,
        "model_weights": _iter_weight_rows(network.layers, network.weights),
    }
    for table, rows in tables.items():
        arrow_table = create_arrow_table(
            [(network.name, *row) for row in rows], SCHEMAS[table]
        )
        write_small_table(spark, arrow_table, table_path(folder, table))
    training_metadata = {}
    if state:
        slots = zip(state.optimizer.slot_names, state.slots)
        rows = [
            (name, state.step, *row)
            for name, slot in slots
            for row in _iter_weight_rows(network.layers, slot)
        ]
        write_small_table(
            spark,
            create_arrow_table(rows, OPTIMIZER_SCHEMA),
            table_path(folder, "optimizer_state"),
        )
        optimizer_name = type(state.optimizer).__name__.lower()
        training_metadata = {
            "optimizer": optimizer_name,
            "settings": state.optimizer._asdict(),
            "updates": state.step,
        }
    yield
    write_text(
        spark,
        join(folder, MANIFEST_FILE),
        json.dumps({"name": network.name, "complete": True, **training_metadata}),
    )


def save_network(
    spark: SparkSession,
    model: Network | TrainingState,
    folder: str,
    layers: Sequence[Layer] | None = None,
) -> None:
    """Save a network or training state as a model with no additional tables."""
    with saving(spark, model, folder, layers):
        pass


def load_optimizer(spark: SparkSession, folder: str) -> Optimizer | None:
    """Load the optimizer and settings a model was trained with, or return None if it was saved without one."""
    manifest = _read_manifest(spark, folder)
    return (
        OPTIMIZERS[manifest["optimizer"]](**manifest["settings"])
        if "optimizer" in manifest
        else None
    )


def load_optimizer_state(
    spark: SparkSession, folder: str, network: Network
) -> TrainingState:
    """Restore a loaded network's training state from its saved optimizer, slots and update count."""
    optimizer = load_optimizer(spark, folder)
    if optimizer is None:
        raise ValueError(f"The model in {folder} was saved without an optimizer")
    rows = (
        spark.read.schema(OPTIMIZER_SCHEMA)
        .parquet(table_path(folder, "optimizer_state"))
        .collect()
    )
    slots = tuple(
        _flatten_weights(
            network.layers, [row for row in rows if row.slot == slot_name], slot_name
        )
        for slot_name in optimizer.slot_names
    )
    return TrainingState(
        network, optimizer, slots, _read_manifest(spark, folder)["updates"]
    )


def load_training_state(
    spark: SparkSession, folder: str, name: str, default: Optimizer | None = None
) -> TrainingState:
    """Load a dense model's final training state, falling back to the `default` optimizer if none was saved."""
    network = load_network(spark, folder, name)
    if default and load_optimizer(spark, folder) is None:
        return TrainingState.start(network, default)
    return load_optimizer_state(spark, folder, network)


def scaling_path(folder: str) -> str:
    """Return the path of the scaling table in a model or job output folder."""
    return table_path(folder, "scaling")


def recipe_path(folder: str) -> str:
    """Return the path of the recipe in a model or job output folder."""
    return join(folder, "recipe.json")


def save_recipe(spark: SparkSession, recipe: Recipe, folder: str) -> None:
    write_text(spark, recipe_path(folder), recipe.to_json())


def load_recipe(spark: SparkSession, path: str) -> Recipe | None:
    """Load a recipe from a JSON file, or return None if the file does not exist."""
    text = read_text(spark, path)
    return None if text is None else Recipe.from_json(text)


def network_to_weight_rows(spark: SparkSession, network: Network) -> DataFrame:
    """Return a network's kernel and bias rows in the `model_weights` layout."""
    schema = "layer int, param string, row_index int, weights array<double>"
    return create_local_df(
        spark, _iter_weight_rows(network.layers, network.weights), schema
    )


def text_model_to_weight_rows(model: TextModel) -> DataFrame:
    """Union the embeddings, with the token as `row_index`, and the head's weight rows."""
    weight_exprs = [
        "0 AS layer",
        "'embedding' AS param",
        "token AS row_index",
        "vector AS weights",
    ]
    return model.embeddings.selectExpr(*weight_exprs).unionByName(
        network_to_weight_rows(model.embeddings.sparkSession, model.head)
    )


def read_text_state_rows(
    spark: SparkSession, folder: str, model: TextModel
) -> DataFrame:
    """Return the weight rows of the trained text model in `folder`, with a column per optimizer slot and `n_updates`."""
    state = load_optimizer_state(spark, folder, model.head)
    slot_names = state.optimizer.slot_names
    layers = model.head.layers
    aligned_rows = zip(
        *(_iter_weight_rows(layers, values) for values in state.stacked())
    )
    array_fields = ", ".join(
        f"{name} array<double>" for name in ("weights", *slot_names)
    )
    rows = [(*group[0][:-1], *(row[-1] for row in group)) for group in aligned_rows]
    head_df = create_local_df(
        spark, rows, f"layer int, param string, row_index bigint, {array_fields}"
    )
    embeddings = spark.read.parquet(table_path(folder, "token_embeddings"))
    state_df = head_df.union(
        embeddings.selectExpr("0", "'embedding'", "token", "vector", *slot_names)
    )
    return state_df.withColumn("n_updates", F.lit(state.step).cast("bigint"))


def network_to_weight_cells(spark: SparkSession, network: Network) -> DataFrame:
    """Return one row per weight: `layer`, `param`, `row_index`, `col_index` and `weight`."""
    cells = F.posexplode("weights").alias("col_index", "weight")
    return network_to_weight_rows(spark, network).select(
        "layer", "param", "row_index", cells
    )


def training_state_to_cells(spark: SparkSession, state: TrainingState) -> DataFrame:
    """Return the rows of `network_to_weight_cells` with a column per optimizer slot and `n_updates`."""
    layers = state.network.layers
    cell_keys = [
        (*key, i)
        for *key, row in _iter_weight_rows(layers, state.network.weights)
        for i in range(len(row))
    ]
    rows = [
        (*cell_key, *values, state.step)
        for cell_key, values in zip(cell_keys, state.stacked().T.tolist())
    ]
    value_fields = ", ".join(
        f"{name} double" for name in ("weight", *state.optimizer.slot_names)
    )
    schema = f"layer int, param string, row_index int, col_index int, {value_fields}, n_updates bigint"
    return create_local_df(spark, rows, schema)


def _read_manifest(spark: SparkSession, folder: str) -> dict:
    """Read `model.json`, raising if the model is incomplete. Return {} for externally written tables without one."""
    text = read_text(spark, join(folder, MANIFEST_FILE))
    if text is None:
        return {}
    with suppress(json.JSONDecodeError):
        if (manifest := json.loads(text))["complete"]:
            return manifest
    raise ValueError(
        f"The model in {folder} is half-written; run the job that saves it again"
    )


def _require_no_other_model(spark: SparkSession, folder: str, name: str) -> None:
    manifest_text = read_text(spark, join(folder, MANIFEST_FILE)) or ""
    # A partial write of the same model may have left a corrupt layer table; allow overwriting it without reading it.
    if f'"name": {json.dumps(name)},' not in manifest_text and exists(
        spark, table_path(folder, "model_layers")
    ):
        other = (
            read_table(spark, folder, "model_layers")
            .filter(F.col("model_name") != name)
            .first()
        )
        if other:
            raise FileExistsError(
                f"Saving {name} in {folder} would replace {other.model_name}"
            )


def _load_layers(spark: SparkSession, folder: str, name: str) -> tuple[Layer, ...]:
    _read_manifest(spark, folder)
    layers_df = read_table(spark, folder, "model_layers").filter(
        F.col("model_name") == name
    )
    layers = sorted(Layer(*row) for row in layers_df.select(*Layer._fields).collect())
    if not layers:
        raise ValueError(f"No model named {name} in {folder}")
    for prev_layer, layer in zip(layers, layers[1:]):
        if prev_layer.n_out != layer.n_in:
            raise ValueError(
                f"Layer {layer.layer} of {name} does not fit the layer before it"
            )
    return tuple(layers)


def _load_dense(
    spark: SparkSession, folder: str, name: str, layers: tuple[Layer, ...]
) -> Network:
    for layer in layers:
        if layer.kind != "dense" or layer.activation not in ACTIVATIONS:
            raise ValueError(
                f"Layer {layer.layer} of {name} is not a supported dense layer: {layer}"
            )
    if weight_count(layers) > MAX_DENSE_WEIGHTS:
        raise ValueError(f"{name} has more than {MAX_DENSE_WEIGHTS} dense weights")
    rows = (
        read_table(spark, folder, "model_weights")
        .filter(F.col("model_name") == name)
        .collect()
    )
    return Network(name, layers, _flatten_weights(layers, rows, name))


def _iter_weight_rows(
    layers: Sequence[Layer], flat_weights: np.ndarray
) -> Iterator[tuple]:
    for layer, (kernel, bias) in zip(layers, unpack_parameters(layers, flat_weights)):
        for row_index, values in enumerate(kernel.tolist()):
            yield layer.layer, "kernel", row_index, values
        yield layer.layer, "bias", 0, bias[:, 0].tolist()


def _flatten_weights(
    layers: Sequence[Layer], rows: Sequence[Row], source_name: str
) -> np.ndarray:
    weights_by_key = {
        (row.layer, row.param, row.row_index): row.weights for row in rows
    }
    parts = []
    for *key, template_row in _iter_weight_rows(layers, np.zeros(weight_count(layers))):
        values = weights_by_key.get(tuple(key))
        if values is None or len(values) != len(template_row):
            raise ValueError(
                f"Weight row {tuple(key)} of {source_name} is missing or has the wrong width"
            )
        parts.append(values)
    return np.concatenate(parts, dtype=np.float64)
