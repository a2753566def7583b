"""Billing table scans: files or a JDBC source, always with declared types."""

from __future__ import annotations

import posixpath
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from condoledger.schema import BILLING_TABLES, TABLE_SCHEMAS, BillingTables


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns, cast to the declared types.

    A cast to the column's own type is dropped by the optimizer, so filters
    still reach the Parquet scan when the files already carry these types.
    """
    return df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def read_table(
    spark: SparkSession, root: str, name: str, fmt: str = "parquet"
) -> DataFrame:
    """Read ``<root>/<name>.<fmt>`` with the table's declared schema."""
    schema = TABLE_SCHEMAS[name]
    path = posixpath.join(root, f"{name}.{fmt}")
    reader = spark.read.format(fmt)
    if fmt == "csv":
        # Text files: every column is read as text and cast, so leading zeros survive.
        string_schema = T.StructType(
            [T.StructField(f.name, T.StringType()) for f in schema.fields]
        )
        reader = reader.option("header", "true").schema(string_schema)
    else:
        # A missing column would read as null and change every result.
        missing = set(schema.fieldNames()) - set(reader.load(path).columns)
        if missing:
            raise ValueError(f"{path} lacks columns: {', '.join(sorted(missing))}")
        # Narrower stored types are widened by the reader.
        reader = reader.schema(schema)
    return conform(reader.load(path), schema)


def read_billing_tables(
    spark: SparkSession, root: str, fmt: str = "parquet"
) -> BillingTables:
    """The four billing tables from ``root``, one file or folder per table."""
    return BillingTables(
        **{name: read_table(spark, root, name, fmt) for name in BILLING_TABLES}
    )


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    name: str,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    predicates: Sequence[str] | None = None,
    dbtable: str | None = None,
) -> DataFrame:
    """One billing table over JDBC, split into parallel range or predicate scans.

    Filters applied later are pushed into each scan's WHERE clause. Parallel
    scans share no snapshot, so a live source should be landed once per run
    (see :func:`condoledger.plans.jobs.land_snapshot`).
    """
    props = dict(properties or {})
    table = dbtable or name
    if predicates:
        df = spark.read.jdbc(url, table, predicates=list(predicates), properties=props)
    elif partition_column is not None:
        df = spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=props,
        )
    else:
        df = spark.read.jdbc(url, table, properties=props)
    # Databases report column names in their own case; map them back.
    by_lower = {c.lower(): c for c in df.columns}
    schema = TABLE_SCHEMAS[name]
    return df.select(
        *[
            F.col(by_lower[f.name.lower()]).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def read_billing_tables_jdbc(
    spark: SparkSession,
    url: str,
    properties: Mapping[str, str] | None = None,
    table_names: Mapping[str, str] | None = None,
    partitioning: Mapping[str, dict] | None = None,
) -> BillingTables:
    """The four billing tables from a database.

    ``table_names`` maps a billing table to its name in the database;
    ``partitioning`` maps it to keyword arguments of :func:`read_jdbc_table`
    (``partition_column``/bounds/``num_partitions`` or ``predicates``).
    """
    names = dict(table_names or {})
    parts = dict(partitioning or {})
    return BillingTables(
        **{
            name: read_jdbc_table(
                spark,
                url,
                name,
                properties,
                dbtable=names.get(name),
                **parts.get(name, {}),
            )
            for name in BILLING_TABLES
        }
    )
