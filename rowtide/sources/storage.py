"""Where jobs keep what they write, and how they cut lineage.

Everything a job writes goes below the shared folder that the cluster names in
``spark.checkpoint.dir``: staged batches, new table versions, cursor rows, quarantined rows and
checkpoints. Each run takes a fresh, uniquely named folder there, so concurrent runs never touch
each other's files and nothing has to be deleted.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, FileType, LocalFileSystem
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_ARROW_TYPES = {"bigint": pa.int64(), "string": pa.string(), "timestamp_ntz": pa.timestamp("us")}


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    # A Spark Connect session has no SparkContext; its server keeps the checkpoint folder.
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; an error if the cluster names none."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = _context_checkpoint_dir(spark)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every executor can reach"
        )
    return configured.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write below the shared folder and return that folder."""
    root = shared_dir(spark)
    if _context_checkpoint_dir(spark) is None:
        try:
            spark.sparkContext.setCheckpointDir(f"{root}/rowtide-checkpoints")
        except Exception:
            pass
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder below the shared folder for one run of a job."""
    root = ensure_checkpoint_dir(spark)
    return f"{root}/rowtide/{label}-{uuid.uuid4().hex}"


def read_if_present(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The Parquet files at ``path``; None if nothing is there. Any other failure is raised."""
    try:
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(path)
    except AnalysisException as failure:
        if failure.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def open_filesystem(path: str) -> tuple[FileSystem, str]:
    """The file system of ``path`` for use without Spark, and the path inside it."""
    if ":/" not in path:
        return LocalFileSystem(), path
    scheme, rest = path.split(":", 1)
    return FileSystem.from_uri(path if rest.startswith("//") else f"{scheme}://{rest}")


def append_row(spark: SparkSession, path: str, row: tuple, schema: StructType, name: str) -> bool:
    """Append one row to the small Parquet table at ``path``, as file ``name`` if possible.

    No Spark job runs for it where this process sees the table's folder itself, and a file of that name
    raises ``FileExistsError``. Otherwise, and for the first row, Spark writes the file, and False is returned.
    """
    try:
        filesystem, inside = open_filesystem(path)
        seen = filesystem.get_file_info(inside).type == FileType.Directory
    except (pa.ArrowException, OSError):
        seen = False
    if not seen:
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(path)
        return False
    if filesystem.get_file_info(f"{inside}/{name}").type != FileType.NotFound:
        raise FileExistsError(f"{path}/{name}")
    arrow = pa.schema([(f.name, _ARROW_TYPES[f.dataType.simpleString()]) for f in schema])
    # Readers pass over names with a leading dot, so they never see half a file.
    hidden = f"{inside}/.{name}-{uuid.uuid4().hex}"
    pq.write_table(pa.Table.from_pylist([dict(zip(schema.names, row))], arrow), hidden, filesystem=filesystem)
    filesystem.move(hidden, f"{inside}/{name}")
    return True


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder.

    Unlike a cache, a reliable checkpoint is not recomputed when an executor is lost, so every
    later use of the result sees the same rows.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
