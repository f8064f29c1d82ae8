"""Test that the README examples run as written and its query list is up to date."""

import re
from pathlib import Path

from featurelab.queries import get_queries_by_name
from featurelab.recipe import Recipe
from tests.test_cli import EXPORT

README = (Path(__file__).parent.parent / "README.md").read_text()


def get_code_example(language, index=0):
    return re.findall(f"```{language}\n(.*?)```", README, re.DOTALL)[index]


def test_every_query_is_listed_once():
    section = README.split("## Ready-made queries")[1].split("\n## ")[0]
    assert sorted(re.findall(r"`(\w+)`", section.split("| --- | --- |")[1])) == sorted(
        get_queries_by_name()
    )


def test_recipe_example_is_valid():
    assert Recipe.from_json(get_code_example("json")).features == [
        "site_yard",
        "site_dock",
        "grade",
        "heat",
    ]


def test_library_example_runs(spark, small_data, tmp_path):
    (tmp_path / "exports").mkdir()
    (tmp_path / "exports" / "export.csv").write_text(EXPORT)
    (tmp_path / "models").symlink_to(small_data)
    namespace = {"spark": spark}
    exec(
        re.sub(r'"(\w+)/"', rf'"{tmp_path}/\1"', get_code_example("python")), namespace
    )
    assert namespace["scores"].count() == 3


def test_shard_example_runs(spark, tmp_path):
    (tmp_path / "shards" / "test").mkdir(parents=True)
    for name in ("data_0", "label_0", "data_782"):
        (tmp_path / "shards" / "test" / f"{name}.csv").write_text("1\n")
    namespace = {"spark": spark}
    exec(
        re.sub(r'"(\w+)/"', rf'"{tmp_path}/\1"', get_code_example("python", 1)),
        namespace,
    )
    assert namespace["held_out"].count() == 2
    assert {row.shard: row.reason for row in namespace["pairs"].collect()} == {
        0: None,
        782: "no_labels",
    }
