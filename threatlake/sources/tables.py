"""Reading stored tables.

Each table lives at ``<root>/<name>.parquet`` (a file or a folder of part
files). Readers apply the declared schema, so column pruning and filter
pushdown reach the Parquet scan, and any DataFrame of the same schema
(JDBC, a Delta snapshot, a test frame) can stand in.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from threatlake.schemas import TABLE_SCHEMAS
from threatlake.session import ensure_utc


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns=None) -> DataFrame:
    """Load one stored table with its declared schema.

    ``columns`` narrows the read to those columns, for readers that must not
    depend on the rest (a legacy layout lacks them).
    """
    ensure_utc(spark)
    schema = TABLE_SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(root, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def read_existing(spark: SparkSession, path: str) -> DataFrame | None:
    """Load a Parquet table as written; None if there is nothing at ``path``.

    Any other fault, such as files whose schemas conflict, is raised.
    """
    ensure_utc(spark)
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
