"""Writers for report datasets and maintained tables.

Every dataset is written by the executors, never through the Spark driver. A run
writes under its own stamp (``run_id=<yyyyMMdd_HHmmss>``) so earlier runs
survive, and each dataset is committed by Spark's output committer: a
folder either holds a finished write (with its ``_SUCCESS`` marker) or is
replaced as a whole on the next attempt.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from condoledger.schema import BOLETO
from condoledger.sources.tables import conform


def write_invoice_table(spark: SparkSession, invoices: DataFrame, path: str) -> DataFrame:
    """Write an invoice table (the seven invoice columns) and read it back typed."""
    invoices.select(*BOLETO.fieldNames()).write.mode("overwrite").parquet(path)
    return conform(spark.read.schema(BOLETO).parquet(path), BOLETO)


def dataset_path(root: str, run_id: str, name: str) -> str:
    """Folder of one report dataset of one run."""
    return posixpath.join(root, f"run_id={run_id}", name)


def _matching(spark: SparkSession, pattern: str) -> list:
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return [status.getPath() for status in fs.globStatus(path) or []]


def run_ids(spark: SparkSession, root: str) -> list[str]:
    """The run stamps below an output root; none if it is missing."""
    return [p.getName().removeprefix("run_id=") for p in _matching(spark, posixpath.join(root, "run_id=*"))]


def finished_datasets(spark: SparkSession, root: str, runs: str = "*") -> list[tuple[str, str, str]]:
    """(run_id, dataset, path) of every dataset whose write has finished, a few per run.

    ``runs`` is a pattern of run stamps. A missing root has none.
    """
    folders = [p.getParent() for p in _matching(spark, dataset_path(root, runs, "*/_SUCCESS"))]
    return [(f.getParent().getName().removeprefix("run_id="), f.getName(), f.toString()) for f in folders]


def finished_folders(spark: SparkSession, root: str, name: str) -> list[tuple[int, str]]:
    """(number, path) of every folder ``<name>=<number>`` below a root whose write has finished."""
    folders = [p.getParent() for p in _matching(spark, posixpath.join(root, f"{name}=*", "_SUCCESS"))]
    return [(int(f.getName().removeprefix(f"{name}=")), f.toString()) for f in folders]


def read_in_order(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A report dataset in the order it was written.

    A large dataset spans many files, which Spark reads by size. Their names
    and the rows' places in them give the order back.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    rows = reader.parquet(path)
    place = F.struct("_metadata.file_path", "_metadata.row_index").alias("_place")
    return rows.select("*", place).orderBy("_place").drop("_place")
