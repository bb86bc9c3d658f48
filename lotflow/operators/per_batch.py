"""Transformations that run in Python on one Arrow batch at a time."""

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from lotflow.schemas import build_schema


def parse_column(
    df: DataFrame,
    input_col: str,
    parse: Callable[[Any], Any],
    output_col: str,
    data_type: DataType,
) -> DataFrame:
    """Replace `input_col` with `output_col`, the result of `parse` on each non-null value.

    Unlike a UDF expression, this is never inlined into a downstream filter, so each value is parsed
    once. It blocks column pruning, so select the required columns first.
    """
    arrow_type = to_arrow_type(data_type)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parsed = [
                parse(raw.as_py()) if raw.is_valid else None for raw in batch[input_col]
            ]
            yield batch.append_column(
                output_col, pa.array(parsed, arrow_type)
            ).drop_columns(input_col)

    return df.mapInArrow(
        parse_batches,
        build_schema(df.drop(input_col).schema, **{output_col: data_type}),
    )


def deduplicate_within_batch(df: DataFrame, gather: Sequence[str] = ()) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without a shuffle.

    Unlike in batch mode, streaming `dropDuplicates` sends every duplicate of a row to one task.
    Rows in a batch that differ only in the `gather` columns are merged into one row, with those
    columns collected into aligned arrays.
    """
    key_schema = df.drop(*gather).schema
    array_fields = [
        StructField(name, ArrayType(df.schema[name].dataType)) for name in gather
    ]

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            deduplicated = groups.aggregate([])
            if gather:
                groups = deduplicated.group_by(key_schema.names, use_threads=False)
                collected = groups.aggregate([(name, "list") for name in gather])
                deduplicated = collected.rename_columns(
                    {f"{name}_list": name for name in gather}
                )
            yield from deduplicated.to_batches()

    return df.mapInArrow(deduplicate_batches, StructType([*key_schema, *array_fields]))
