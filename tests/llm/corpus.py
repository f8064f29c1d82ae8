"""Small test corpora. All text is synthetic."""

import random
from contextlib import contextmanager

DOCS_SCHEMA = "doc_id bigint, text string"

# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "id",
    "key",
    "row",
    "score",
    "size",
    "doc",
    "node",
    "bits",
    "place",
    "epoch",
    "ids",
    "label",
    "a.b c",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Two\x0bWORDS",
    "naïve ☃ 😀 文字 joined\x1cstill",
    "x" * 70_000,
    "la " * 5_000,
]


def generate_text(seed, num_words, vocabulary=2_000):
    """Generate deterministic text from synthetic words of two or three syllables."""
    rng = random.Random(seed)
    syllables = "an be ci do er fu ga hi jo ka le mo nu or pa re si tu".split()
    word_ids = (rng.randrange(vocabulary) + 18 for _ in range(num_words))
    return " ".join(
        "".join(syllables[n // 18**i % 18] for i in range(3) if n >= 18**i)
        for n in word_ids
    )


def make_docs_df(spark, texts, partitions=3):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), DOCS_SCHEMA).repartition(
        partitions
    )


def add_conflicting_columns(df):
    for name in CONFLICTING_COLUMNS:
        if name not in df.columns:
            df = df.selectExpr("*", f"'extra' AS `{name}`")
    return df


@contextmanager
def settings(spark, values):
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


def collect_by_id(df, id_col="doc_id"):
    return {row[id_col]: row for row in df.collect()}
