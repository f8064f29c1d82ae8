"""Storage utilities for output tables, scratch tables and small files on any Hadoop file system."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from featurelab.session import default_settings

# Matches Spark writer output: part files, partition directories, markers and checksums.
SPARK_OUTPUT_PATTERN = re.compile(
    r"part-.*|[^=]+=.*|_SUCCESS|_temporary|\..*\.crc|\.spark-staging-.*"
)

# Upstream shuffle files are no longer needed once a table is materialized.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def join(folder: str, *names: str) -> str:
    """Join path components onto `folder`, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="featurelab-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return join(
        get_checkpoint_dir(spark), "featurelab", f"{purpose}-{uuid.uuid4().hex}"
    )


def require_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise unless `path` is missing, empty or Spark output, so a wrong path cannot cause data loss."""
    if exists(spark, path) and not exists(spark, join(path, "_SUCCESS")):
        unexpected_names = [
            name
            for name in list_names(spark, path)
            if not SPARK_OUTPUT_PATTERN.fullmatch(name)
        ]
        if unexpected_names:
            raise FileExistsError(
                f"{path} is not an earlier result and will not be replaced: it holds {unexpected_names[0]}"
            )


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at `path` and return a DataFrame that reads it back."""
    require_safe_to_overwrite(df.sparkSession, path)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.to(df.schema.toNullable()) if partition_by else stored_df


class ScratchTable:
    """A DataFrame materialized to a temporary table that survives executor loss and is deleted on exit."""

    def __init__(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        path = new_scratch_path(df.sparkSession, "scratch")
        with default_settings(df.sparkSession, SHUFFLE_CLEANUP_CONF):
            self.table = write_table(df, path, partition_by)
        self._file_system, self._location = _get_filesystem_and_path(
            df.sparkSession, path
        )
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the table early. Only call this once nothing will read it again."""
        self._file_system.delete(self._location, True)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` to a scratch table that is deleted when the application exits."""
    return ScratchTable(df).table


@contextmanager
def scratch_table(
    df: DataFrame, partition_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Materialize `df` to a scratch table that is deleted when the block exits."""
    scratch = ScratchTable(df, partition_by)
    try:
        yield scratch.table
    finally:
        scratch.remove()


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def create_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Create an Arrow table from a few rows of fitted state and a Spark DDL schema."""
    arrow_schema = ddl_to_arrow_schema(schema)
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows of fitted state. Reading it requires no Python worker."""
    return spark.createDataFrame(create_arrow_table(rows, schema))


def union_all(
    spark: SparkSession, tables: Sequence[DataFrame], schema: str
) -> DataFrame:
    """Union zero or more DataFrames by column name. Each must have the columns of `schema`."""
    return reduce(
        lambda left, right: left.unionByName(right),
        tables,
        create_local_df(spark, [], schema),
    )


def write_small_table(spark: SparkSession, table: pa.Table, path: str) -> None:
    """Write an in-memory Arrow table to a single Parquet file without starting a Spark job."""
    buffer = pa.BufferOutputStream()
    pq.write_table(table, buffer, compression="none", use_dictionary=False)
    _write_bytes(spark, path, buffer.getvalue().to_pybytes())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing file."""
    _write_bytes(spark, path, text.encode())


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small marker file."""
    write_text(spark, path + ".pending", text)
    rename(spark, path + ".pending", path)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in `folder`, or return an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to an unused path on the same file system."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    if not fs.rename(source_path, _get_filesystem_and_path(spark, target)[1]):
        raise OSError(f"Could not create {target}")


def resolve_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of an existing `path`, resolved through any mount table."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.resolvePath(hadoop_path).toString()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path or glob pattern with its scheme and authority. The path need not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


class OwnedFolder:
    """A uniquely named directory that this run owns and can safely delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.path = join(parent, f"{prefix}-{uuid.uuid4().hex[:12]}")
        self._file_system, self._location = _get_filesystem_and_path(spark, self.path)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Register the directory for deletion on application exit. It must already exist."""
        self._file_system.deleteOnExit(self._location)


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def _write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.getScheme() == "file":
        # Write local or mounted paths directly, since bytes sent to the JVM are base64-encoded.
        local_path = Path(fs.makeQualified(hadoop_path).toUri().getPath())
        local_path.parent.mkdir(parents=True, exist_ok=True)
        local_path.write_bytes(content)
        return
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()
