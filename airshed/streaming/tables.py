"""The sink of streaming jobs on plain Parquet.

``append_batch`` writes one micro-batch into its own partition, replacing that
partition only.  A batch replayed after a failure carries the same batch id and
rewrites the same partition, so it is never counted twice.  Where a job keeps one row
for each key, it appends what each batch says of its keys, and readers reduce that to
the row that counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COLUMN = "_batch"


def append_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch as partition ``_batch=<id>`` of ``root`` (replacing only it)."""
    (
        df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(root)
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All appended batches of ``root`` without the batch column (empty if none yet)."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(root).select(*schema.fieldNames())
