"""Reading the input tables.

Every table is one Parquet data set under a root folder. Readers select only
the columns a job uses, so the scan reads just those column chunks
(``ReadSchema`` in the plan) and pushes filters into the row-group scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """Read table ``name`` from ``root``, keeping only ``columns`` when given."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet data set at ``path``, or None when the path does not exist yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
