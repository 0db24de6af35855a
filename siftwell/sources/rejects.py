"""Lines rejected as errors by filter or discovery runs, stored as Parquet under ``root/job=<name>/``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell import schemas
from siftwell.sources.files import read_partitioned, write_partitions


def write_rejected_lines(rejected_df: DataFrame, root: str, job: str) -> None:
    """Write rejected lines with their source file and rejection reason, overwriting the job's partition."""
    write_partitions(
        rejected_df.withColumn("job", F.lit(job)).select(*schemas.REJECTED_LINE.names),
        root,
        ["job"],
    )


def read_rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read rejected log lines with their job, source file and rejection reason."""
    return read_partitioned(spark, root, schemas.REJECTED_LINE)
