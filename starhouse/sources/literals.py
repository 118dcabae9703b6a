"""Small DataFrames built from literals, such as a list of years or a fiscal calendar."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import ArrayType, StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a DataFrame from literal rows and a DDL schema.

    Unlike ``createDataFrame``, this needs no Python workers, and the optimizer knows it is small.
    """
    records = array(*(struct(*map(lit, row)) for row in rows))
    typed_records = records.cast(ArrayType(StructType.fromDDL(schema)))
    return spark.range(1, numPartitions=1).select(inline(typed_records))
