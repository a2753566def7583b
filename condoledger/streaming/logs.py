"""Change logs that streams append to, folded into a base from time to time.

Every micro-batch writes one folder, ``batch_id=<n>``, and replaces it if the
batch is retried. After ``FOLD_EVERY`` batches, all that was written so far is
merged into ``base_id=<n>``. Readers take the newest finished base and the
batches after it, so the cost of reading does not grow with the number of
batches, and a stop while folding loses nothing. Folders that a newer base
covers are never read again and can be deleted at any later time.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from condoledger.plans.sinks import finished_folders

FOLD_EVERY = 10


def append(batch: DataFrame, batch_id: int, root: str) -> None:
    batch.write.mode("overwrite").parquet(posixpath.join(root, f"batch_id={batch_id}"))


def _parts(spark: SparkSession, root: str) -> tuple[list[str], list[tuple[int, str]]]:
    """The newest base, if any, and the batches after it with their numbers."""
    base = max(finished_folders(spark, root, "base_id"), default=(-1, None))
    later = sorted(b for b in finished_folders(spark, root, "batch_id") if b[0] > base[0])
    return [base[1]] if base[1] else [], later


def read(spark: SparkSession, root: str) -> DataFrame:
    """All rows of the log: the newest base and the batches after it."""
    base, later = _parts(spark, root)
    return spark.read.parquet(*base, *(path for _, path in later))


def fold(spark: SparkSession, root: str, merge: Callable[[DataFrame], DataFrame], every: int = FOLD_EVERY) -> None:
    """Merge the log into a new base once ``every`` batches have come since the last one."""
    _, later = _parts(spark, root)
    if len(later) >= every:
        merge(read(spark, root)).write.mode("overwrite").parquet(posixpath.join(root, f"base_id={later[-1][0]}"))


def publish(table: DataFrame, batch_id: int, root: str, keys: list[str]) -> None:
    """Write a table as it stands after a batch, and the rows that the batch has changed.

    ``updates/batch_id=<n>`` holds the new and the changed rows, and with
    ``removed`` set the rows whose keys are gone. Repeating a batch replaces both.
    """
    spark = table.sparkSession
    path = lambda kind: posixpath.join(root, kind, f"batch_id={batch_id}")
    table.write.mode("overwrite").parquet(path("table"))
    now = spark.read.parquet(path("table"))
    earlier = [b for b in finished_folders(spark, posixpath.join(root, "table"), "batch_id") if b[0] < batch_id]
    before = spark.read.parquet(max(earlier)[1]) if earlier else now.limit(0)
    same_keys = lambda a, b: [a[k].eqNullSafe(b[k]) for k in keys]
    changed = now.exceptAll(before).withColumn("removed", F.lit(False))
    gone = before.join(now, same_keys(before, now), "left_anti").withColumn("removed", F.lit(True))
    changed.unionByName(gone).write.mode("overwrite").parquet(path("updates"))


def published(spark: SparkSession, root: str) -> DataFrame:
    """The newest finished table."""
    return spark.read.parquet(max(finished_folders(spark, posixpath.join(root, "table"), "batch_id"))[1])


def updates(spark: SparkSession, root: str) -> Iterator[DataFrame]:
    """What each batch has changed, in order."""
    for _, path in sorted(finished_folders(spark, posixpath.join(root, "updates"), "batch_id")):
        yield spark.read.parquet(path)
