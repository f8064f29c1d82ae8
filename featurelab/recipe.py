"""Preprocessing recipes that convert the lines of a delimited export into a numeric table."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructType,
)

from featurelab.operators.cleaning import apply_steps, drop_columns
from featurelab.operators.encoding import OnUnknown, one_hot, ordinal_encode
from featurelab.operators.validation import accepted, validate_lines, satisfies_domains
from featurelab.schema import declare_field, get_field_title

FIELD_TYPES = {
    dtype.simpleString(): dtype
    for dtype in (StringType(), IntegerType(), LongType(), DoubleType())
}


@dataclass(frozen=True)
class Recipe:
    """An export's schema, in file order, and the preprocessing applied to each field.

    Fields in `drop` are removed, those in `one_hot` become one 0/1 column per category, and those in
    `ordinal` become their category index. The resulting clean columns are `label` and the features.
    """

    schema: StructType
    label: str
    drop: Sequence[str] = ()
    one_hot: Sequence[str] = ()
    ordinal: Sequence[str] = ()
    sep: str = ","

    def __post_init__(self) -> None:
        dropped_or_encoded = [*self.drop, *self.one_hot, *self.ordinal]
        for name in (self.label, *dropped_or_encoded):
            if name not in self.schema.names:
                raise ValueError(f"The schema has no field {name}")
        for field in self.schema:
            if (
                field.name in (*self.one_hot, *self.ordinal)
                and "states" not in field.metadata
            ):
                raise ValueError(
                    f"Field {field.name} needs declared states to be encoded"
                )
            if field.name not in dropped_or_encoded and not isinstance(
                field.dataType, NumericType
            ):
                raise ValueError(
                    f"Field {field.name} is not a number; drop it or encode it"
                )
        if self.label not in self.titles:
            raise ValueError(f"The label {self.label} must remain a single column")

    @property
    def titles(self) -> dict[str, str]:
        """Ordered mapping of clean column names to their report titles."""
        titles = []
        for field in self.schema:
            if field.name in self.one_hot:
                category_titles = (
                    f"{get_field_title(field)}[{category}]"
                    for category in field.metadata["states"]
                )
                titles += zip(self.flag_columns(field.name), category_titles)
            elif field.name not in self.drop:
                titles.append((field.name, get_field_title(field)))
        if len(dict(titles)) < len(titles):
            raise ValueError(
                f"Two clean columns share a name: {', '.join(name for name, _ in titles)}"
            )
        return dict(titles)

    @property
    def features(self) -> list[str]:
        """Names of the clean columns, excluding the label."""
        return [name for name in self.titles if name != self.label]

    def flag_columns(self, name: str) -> list[str]:
        """Return the indicator column names for a one-hot field, such as `geography_france`."""
        return [
            re.sub(r"\W", "_", f"{name}_{category}".lower())
            for category in self.schema[name].metadata["states"]
        ]

    def is_valid(self) -> Column:
        """Return a predicate for typed records usable in training: every field is in its domain."""
        return satisfies_domains(self.schema)

    def is_scorable(self) -> Column:
        """Return a predicate for typed records that can be scored, regardless of their label."""
        return satisfies_domains(
            field for field in self.schema if field.name != self.label
        )

    def known_label(self) -> Column:
        """Return the label if it is in its domain, otherwise null."""
        return F.when(satisfies_domains([self.schema[self.label]]), F.col(self.label))

    def check(self, lines_df: DataFrame, need_label: bool = True) -> DataFrame:
        """Parse and validate raw lines. Lines used only for scoring do not need a label."""
        return validate_lines(
            lines_df, self.schema, () if need_label else (self.label,), self.sep
        )

    def encode(
        self, records_df: DataFrame, on_unknown: OnUnknown = "null"
    ) -> DataFrame:
        """Replace the categorical columns of typed records with their encodings, keeping all other columns."""
        steps = []
        for field in self.schema:
            encoder_kwargs = {
                "column": field.name,
                "states": field.metadata.get("states"),
                "on_unknown": on_unknown,
            }
            if field.name in self.one_hot:
                steps.append(
                    partial(
                        one_hot, names=self.flag_columns(field.name), **encoder_kwargs
                    )
                )
            elif field.name in self.ordinal:
                steps.append(partial(ordinal_encode, **encoder_kwargs))
        return apply_steps(records_df, steps)

    def clean(self, records_df: DataFrame) -> DataFrame:
        """Drop and encode typed fields to produce the clean columns; columns outside the schema are kept."""
        return self.encode(drop_columns(records_df, *self.drop))

    def clean_records(self, records_df: DataFrame) -> DataFrame:
        """Filter a typed, unvalidated table to its valid rows and clean them."""
        return self.clean(records_df.filter(self.is_valid()))

    def clean_lines(self, lines_df: DataFrame, need_label: bool = True) -> DataFrame:
        """Validate raw export lines and clean the accepted ones."""
        return self.clean(accepted(self.check(lines_df, need_label)))

    def to_json(self) -> str:
        """Serialize the recipe to JSON that can be stored alongside a model or edited by hand."""
        fields = [
            {
                "name": f.name,
                "type": f.dataType.simpleString(),
                "required": not f.nullable,
                **f.metadata,
            }
            for f in self.schema
        ]
        steps = {
            "drop": list(self.drop),
            "one_hot": list(self.one_hot),
            "ordinal": list(self.ordinal),
        }
        return json.dumps(
            {"fields": fields, "label": self.label, **steps, "sep": self.sep}, indent=2
        )

    @classmethod
    def from_json(cls, json_str: str) -> Recipe:
        """Deserialize `to_json` output. Besides `name` and `type`, a field accepts the options of `declare_field`."""
        config = json.loads(json_str)
        fields = []
        for options in config.pop("fields"):
            name = options.pop("name")
            type_name = options.pop("type")
            if type_name not in FIELD_TYPES:
                raise ValueError(
                    f"The type of {name} must be one of {', '.join(FIELD_TYPES)}"
                )
            fields.append(declare_field(name, FIELD_TYPES[type_name], **options))
        steps = {
            key: tuple(config.pop(key, ())) for key in ("drop", "one_hot", "ordinal")
        }
        return cls(StructType(fields), **steps, **config)
