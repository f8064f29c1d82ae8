"""Schema and feature encoding recipe for the customer export."""

from __future__ import annotations

from pyspark.sql.types import DoubleType, IntegerType, StringType, StructType

from featurelab.recipe import Recipe
from featurelab.schema import declare_field

# Allowed values of the two categorical columns. Their order determines the encoding.
COUNTRIES = ("France", "Germany", "Spain")
GENDERS = ("Female", "Male")

# The 14 fields of an export line, in file order, with their header titles and allowed values.
SCHEMA = StructType(
    [
        declare_field("row_no", StringType(), title="RowNumber", required=False),
        declare_field("customer_id", StringType(), title="CustomerID", required=False),
        declare_field("surname", StringType(), title="Surname", required=False),
        declare_field("credit_score", IntegerType(), title="CreditScore"),
        declare_field("geography", StringType(), title="Geography", states=COUNTRIES),
        declare_field("gender", StringType(), title="Gender", states=GENDERS),
        declare_field("age", IntegerType(), title="Age"),
        declare_field("tenure", IntegerType(), title="Tenure"),
        declare_field("balance", DoubleType(), title="Balance", minimum=0.0),
        declare_field("num_of_products", IntegerType(), title="NumOfProducts"),
        declare_field("has_cr_card", IntegerType(), title="HasCrCard"),
        declare_field("is_active_member", IntegerType(), title="IsActiveMember"),
        declare_field(
            "estimated_salary", DoubleType(), title="EstimatedSalary", minimum=0.0
        ),
        declare_field("exited", IntegerType(), title="Exited", states=(0, 1)),
    ]
)

CUSTOMER_RECIPE = Recipe(
    SCHEMA,
    label="exited",
    drop=("row_no", "customer_id", "surname"),
    one_hot=("geography",),
    ordinal=("gender",),
)

LABEL = CUSTOMER_RECIPE.label
FEATURES = CUSTOMER_RECIPE.features
CLEAN_TITLES = CUSTOMER_RECIPE.titles
CLEAN_COLUMNS = list(CLEAN_TITLES)
NUMERIC_FIELDS = [field.name for field in SCHEMA if field.dataType != StringType()]
