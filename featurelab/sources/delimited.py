"""Delimited text I/O: read raw lines, and write and read headerless records."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from featurelab.operators.cleaning import split_lines
from featurelab.operators.lookups import lookup_join, materialize_lookup_to_disk
from featurelab.sources.blocks import (
    QUOTE,
    Block,
    read_block_records,
    split_into_blocks,
    default_block_bytes,
    repartition_blocks,
)
from featurelab.sources.storage import (
    materialize,
    qualify_path,
    require_safe_to_overwrite,
)
from featurelab.sources.task_files import is_executor_accessible
from featurelab.sources.text_files import add_line_numbers

LINES_PER_FILE = 10**11
COMPRESSED_FILE_PATTERN = r"\.(gz|bz2|deflate|lz4|snappy|zst)$"

# Spark's defaults trim values and escape quotes with a backslash; these options preserve values exactly.
LOSSLESS_CSV_OPTIONS = {
    "header": False,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or folder as rows of `line_id`, `file_name`, zero-based `line_no`, `exported_at` and `line`.

    `line_id` is the file's index in name order times `LINES_PER_FILE`, plus `line_no`. It is independent
    of partitioning and traces a quarantined record back to its source line. Lines end in LF, CRLF or CR,
    and a leading byte-order mark is dropped. `exported_at` is the file's modification time.
    """
    lines = add_line_numbers(spark.read.text(str(path)))
    # A single-partition window is safe: one row per file is no larger than Spark's own file listing.
    file_index = (
        F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("file")).cast("bigint")
        - 1
    )
    files = materialize_lookup_to_disk(
        lines.filter("line_no = 0").select(
            "file", (file_index * LINES_PER_FILE).alias("first_id")
        )
    )
    return lookup_join(lines, files, ["file"]).selectExpr(
        "first_id + line_no AS line_id",
        "file AS file_name",
        "line_no",
        "modified_at AS exported_at",
        "line",
    )


def csv_scan(
    spark: SparkSession, path: str, names: Sequence[str], sep: str = ","
) -> DataFrame:
    """Parse each line into string fields by position, keeping headers and malformed lines."""
    return split_lines(read_lines(spark, path), names, sep)


def csv_sink(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write the rows as a folder of headerless delimited files, overwriting any previous export."""
    require_safe_to_overwrite(df.sparkSession, path)
    df.write.options(**LOSSLESS_CSV_OPTIONS, sep=sep, emptyValue="").csv(
        str(path), mode="overwrite"
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    sep: str = ",",
    block_bytes: int | None = None,
) -> DataFrame:
    """Read `csv_sink` output, matching columns by position. Empty strings become null; malformed rows raise an error.

    Fields may contain line breaks, which limits Spark's reader to one task per file. This reader uses
    the quote parity before each block to run one task per `block_bytes`. It falls back to Spark's reader
    only for files that are compressed or that executors cannot open directly.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    files = spark.read.load(str(path), "binaryFile").selectExpr(
        "path AS file", "length AS size"
    )
    if not (
        is_executor_accessible(qualify_path(spark, path))
        and files.filter(F.col("file").rlike(COMPRESSED_FILE_PATTERN)).isEmpty()
    ):
        return (
            spark.read.schema(schema)
            .options(**LOSSLESS_CSV_OPTIONS, sep=sep, multiLine=True, mode="FAILFAST")
            .csv(str(path))
        )

    def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (Block(**row) for batch in batches for row in batch.to_pylist()):
            yield from (
                pa.record_batch({"line": records})
                for records in read_block_records(block, quoted=True)
            )

    blocks = repartition_blocks(
        materialize(
            split_into_blocks(files, QUOTE, block_bytes or default_block_bytes(spark))
        )
    )
    raw_columns = [f"field_{i}" for i in range(len(schema))]
    parsed_df = split_lines(
        blocks.mapInArrow(read_records, "line string").filter("line != ''"),
        raw_columns,
        sep,
    )
    validated_df = parsed_df.filter(
        f"IF(well_formed, true, raise_error('Not a record of {len(schema)} fields: ' || line))"
    )
    return validated_df.select(
        [
            F.col(name).cast(field.dataType).alias(field.name)
            for name, field in zip(raw_columns, schema)
        ]
    )


def read_numeric_csv(
    spark: SparkSession, path: str, names: Sequence[str], sep: str = ","
) -> DataFrame:
    """Read headerless numeric rows by position, failing on malformed rows.

    Numbers contain no line breaks, so the files are splittable.
    """
    schema = StructType([StructField(name, DoubleType()) for name in names])
    return spark.read.schema(schema).options(sep=sep, mode="FAILFAST").csv(str(path))
