"""Read Parquet files whose column types were inferred separately for each file.

Per-file inference stores scores as integers if all scores in a window are whole numbers, and post times as floats if
any is missing. Spark requires one type per column in a scan, so files are grouped by schema and scanned per group.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import FractionalType, StructField, StructType


def group_files_by_schema(
    spark: SparkSession, uris: Sequence[str], declared_schema: StructType
) -> list[tuple[StructType, list[str]]]:
    """Group files by the stored types of the declared columns. Only the footers are read, on the executors.

    A column is omitted from a file's schema if it is missing, or untyped because it contains only nulls.
    """
    columns = declared_schema.names

    def read_schemas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schema_ddls = []
            for fs, path in map(FileSystem.from_uri, batch["uri"].to_pylist()):
                file_types = {
                    field.name: field.type
                    for field in pq.read_schema(path, filesystem=fs)
                }
                fields = [
                    (name, file_types[name])
                    for name in columns
                    if file_types.get(name, pa.null()) != pa.null()
                ]
                schema_ddls.append(from_arrow_schema(pa.schema(fields)).simpleString())
            yield batch.append_column("types", pa.array(schema_ddls))

    uris_by_schema = defaultdict(list)
    if uris:
        files_df = spark.createDataFrame(pa.table({"uri": list(uris)}))
        for uri, ddl in files_df.mapInArrow(
            read_schemas, "uri string, types string"
        ).collect():
            uris_by_schema[ddl].append(uri)
    return [
        (StructType.fromDDL(ddl), group_uris)
        for ddl, group_uris in sorted(uris_by_schema.items())
    ]


def cast_to_declared_type(
    field: StructField, stored_schema: StructType, strict: bool
) -> Column:
    """Cast a stored column to its declared type. Failed casts return null; if ``strict``, any lossy cast raises."""
    if field.name not in stored_schema.names:
        return F.lit(None).cast(field.dataType).alias(field.name)
    value = F.col(field.name)
    stored_type = stored_schema[field.name].dataType
    result = value.try_cast(field.dataType)
    if strict and stored_type != field.dataType:
        is_missing = (
            value.isNull() | F.isnan(value)
            if isinstance(stored_type, FractionalType)
            else value.isNull()
        )
        message = F.format_string(
            f"the {field.name} %s would be truncated", value.cast("string")
        )
        result = F.when(
            is_missing | (result.try_cast(stored_type) == value), result
        ).otherwise(F.raise_error(message))
    return result.alias(field.name)
