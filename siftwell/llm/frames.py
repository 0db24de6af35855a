"""DataFrame helpers for applying vectorized Arrow functions to columns and checkpointing intermediate results."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from siftwell.llm.arrays import split_batches
from siftwell.session import materialize, temporary_settings

# Target batch size in bytes. Kept small because vectorized code allocates temporaries many times the size of its input.
BATCH_BYTES = 2**20


def column(name: str) -> Column:
    """Return a column by its literal name, quoted so that dots are not parsed as nested field access."""
    return F.col("`{}`".format(name.replace("`", "``")))


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given schema from Arrow arrays, NumPy arrays or lists."""
    arrays = [
        (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )
        for values, data_type in zip(columns, schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def with_arrow_columns(
    df: DataFrame,
    input_col: Column,
    compute: Callable[[pa.Array], Sequence],
    added_ddl: str,
    without: Sequence[str] = (),
    batch_size: int = BATCH_BYTES,
) -> DataFrame:
    """Add columns by applying ``compute`` to Arrow batches of ``input_col``, without a shuffle.

    ``added_ddl`` is the DDL schema of the new columns, which overwrite any with the same names. Columns listed in
    ``without`` are dropped, and all others pass through unchanged.
    """
    added_schema = StructType.fromDDL(added_ddl)
    added_arrow_schema = arrow_schema(added_ddl)
    passthrough_schema = df.drop(*added_schema.names, *without).schema
    output_names = passthrough_schema.names + added_schema.names

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, 0, batch_size):
            added_batch = record_batch(compute(batch.column(0)), added_arrow_schema)
            yield pa.RecordBatch.from_arrays(
                batch.columns[1:] + added_batch.columns, output_names
            )

    input_df = df.select(input_col, *map(column, passthrough_schema.names))
    input_df = input_df.toDF(*(f"input{i}" for i in range(len(passthrough_schema) + 1)))
    return input_df.mapInArrow(
        process_partition, StructType(passthrough_schema.fields + added_schema.fields)
    )


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory and delete its upstream shuffle files, which are no longer needed."""
    with temporary_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(df.select("*"))
