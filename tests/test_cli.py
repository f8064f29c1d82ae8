"""End-to-end tests for the CLI jobs, using files on disk. All customer data is synthetic."""

import math

import numpy as np
import pytest

from featurelab.cli import main
from featurelab.plans.shard_scores import read_scores
from featurelab.sources.models import load_training_state
from tests.awkward import HEADER

EXPORT = f"""\
1,101,Alder,500,France,Female,30,0,0.0,1,1,1,40000.0,1
2,102,"Birch, Jr",600,Germany,Male,40,5,1000.0,2,1,0,50000.0,0
{HEADER}
3,103,Cedar,700,Spain,Male,50,10,2000.0,3,1,1,60000.0,0
4,104,Dogwood,700,Italy,Male,50,10,2000.0,3,1,1,60000.0,0
5,105,Elm,700,Spain,Male,50,10,2000.0,3,1,1,60000.0,
"""
HIGH, LOW = 2 / 3**0.5, -1 / 3**0.5
FEATURE_ROWS = [
    [-1, HIGH, LOW, LOW, -HIGH, -1, -1, -1, -1, 0, -LOW, -1, 1],
    [0, LOW, HIGH, LOW, -LOW, 0, 0, 0, 0, 0, -HIGH, 0, 0],
    [1, LOW, LOW, HIGH, -LOW, 1, 1, 1, 1, 0, -LOW, 1, 0],
]


@pytest.fixture
def export(spark, tmp_path):
    (tmp_path / "export.csv").write_text(EXPORT)
    return tmp_path / "export.csv"


def run(*args):
    main([str(arg) for arg in args])


def test_featurize_is_idempotent(spark, export, tmp_path):
    for _ in range(2):
        run("featurize", "--input", export, "--output", tmp_path / "out")
    lines = [
        line
        for part in (tmp_path / "out" / "features").glob("part-*")
        for line in part.read_text().splitlines()
    ]
    rows = sorted([float(cell) for cell in line.split(",")] for line in lines)
    np.testing.assert_allclose(rows, FEATURE_ROWS, atol=1e-12)
    assert sorted(line[-2:] for line in lines) == [",0", ",0", ",1"]
    reasons = (
        spark.read.parquet(str(tmp_path / "out" / "quarantine"))
        .orderBy("line_id")
        .select("reasons")
        .collect()
    )
    assert [row.reasons for row in reasons] == [["geography:state"], ["exited:missing"]]


def test_profile(export, tmp_path, capsys):
    run("profile", "--input", export, "--output", tmp_path / "out")
    assert "Geography[Germany]" in capsys.readouterr().out


def test_retrained_model_scores_new_exports(
    spark, export, small_data, tmp_path, capsys
):
    model_dir = tmp_path / "model"
    path_args = [
        "--input",
        export,
        "--features",
        tmp_path / "data",
        "--model",
        small_data,
        "--output",
        model_dir,
    ]
    run("retrain", *path_args, "--epochs", 2)
    assert "before" in capsys.readouterr().out
    run(
        "score",
        "--input",
        export,
        "--model",
        model_dir,
        "--output",
        tmp_path / "scored",
    )
    scores = {
        row.customer_id: row.score
        for row in spark.read.parquet(str(tmp_path / "scored" / "scores")).collect()
    }
    assert (
        sorted(scores) == ["101", "102", "103", "105"]
        and scores["103"] == scores["105"]
    )


def test_train_on_feature_file_resumes_from_saved_optimizer_state(
    spark, export, small_data, tmp_path
):
    retrain_args = [
        "--input",
        export,
        "--features",
        tmp_path / "data",
        "--model",
        small_data,
        "--output",
        tmp_path / "v1",
    ]
    run("retrain", *retrain_args, "--epochs", 2)
    train_args = [
        "--input",
        tmp_path / "data" / "features",
        "--model",
        tmp_path / "v1",
        "--output",
        tmp_path / "v2",
    ]
    run("train", *train_args, "--label-index", 12, "--epochs", 3)
    assert [
        load_training_state(spark, tmp_path / name, "churn_mlp").step
        for name in ("v1", "v2")
    ] == [2, 5]


@pytest.mark.parametrize(
    "job", ["retrain-text", "retrain-text-by-shard", "retrain-text-by-shard --bigrams"]
)
def test_retrain_text_on_shard_files(spark, small_data, tmp_path, job):
    for split in ("train", "test"):
        (tmp_path / "shards" / split).mkdir(parents=True)
        (tmp_path / "shards" / split / "data_0.csv").write_text("0,0,1,1\n0,2,2,3\n")
        (tmp_path / "shards" / split / "label_0.csv").write_text("1\n0\n")
    path_args = [
        "--input",
        tmp_path / "shards",
        "--model",
        small_data,
        "--output",
        tmp_path / "out",
    ]
    run(*job.split(), *path_args, "--epochs", 2)
    curve = (
        spark.read.parquet(str(tmp_path / "out" / "metrics.parquet"))
        .orderBy("epochs_done")
        .collect()
    )
    assert [row.n for row in curve] == [2, 2, 2] and curve[2].test_loss < curve[
        0
    ].test_loss

    model_args = [
        "--model",
        *([small_data, "--bigrams"] if "bigrams" in job else []),
        tmp_path / "out" / "model",
    ]
    run(
        "score-text",
        "--input",
        tmp_path / "shards",
        "--split",
        "test",
        *model_args,
        "--output",
        tmp_path / "scores",
    )
    first, second = (
        row.score
        for row in read_scores(spark, tmp_path / "scores").orderBy("line_no").collect()
    )
    assert -math.log(first * (1 - second)) / 2 == pytest.approx(curve[2].test_loss)


def test_query_by_name(spark, small_data, tmp_path):
    run("query", "column_moments", "--input", small_data, "--output", tmp_path / "out")
    assert spark.read.parquet(str(tmp_path / "out" / "column_moments")).count() == 9


def test_query_persists_state_in_output_dir_and_resumes_from_it(
    spark, small_data, tmp_path
):
    run("query", "train_dense_curve", "--input", small_data, "--output", tmp_path)
    assert (tmp_path / "train_dense_curve-stored" / "model_weights.parquet").exists()
    for _ in range(2):
        run(
            "query", "stream_daily_rejects", "--input", small_data, "--output", tmp_path
        )
    commits = (
        tmp_path / "stream_daily_rejects-stored" / "checkpoint" / "commits"
    ).glob("[0-9]*")
    assert [path.name for path in commits] == ["0"]


def test_path_arguments_are_required(capsys):
    with pytest.raises(SystemExit):
        run("retrain", "--input", "somewhere")
    assert "--output, --model, --features" in capsys.readouterr().err
