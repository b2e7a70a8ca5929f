"""Writers for job outputs.

* Parquet and header CSV folders, overwritten in place
* catalog tables over a written folder, replacing an earlier version
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger("airshed")


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def write_csv(df: DataFrame, path: str, sort_keys: list[str] | None = None) -> None:
    """Header CSV folder; with ``sort_keys`` the part files hold the rows in key order."""
    if sort_keys:
        df = df.orderBy(*sort_keys)
    exact = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    df.write.mode("overwrite").options(**exact).csv(path)


def register_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """(Re)point catalog table ``name`` at a written folder; the old data stays untouched."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source=fmt)
    return spark.table(name)


def store_table(spark: SparkSession, df: DataFrame, name: str, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and make it catalog table ``name``."""
    write_parquet(df, path)
    return register_table(spark, name, path)
