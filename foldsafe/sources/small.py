"""Small DataFrames built from Python values."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline
from pyspark.sql.types import StructType

from foldsafe.functions.literals import typed_literal


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals in the query plan, so it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    literal = typed_literal(records, f"array<{struct_type.simpleString()}>")
    return spark.range(1, numPartitions=1).select(inline(literal))


def create_names_df(
    spark: SparkSession, column: str, names: Iterable[str]
) -> DataFrame:
    """Build a DataFrame with one row per name, so results can include names that have no data."""
    return create_local_df(spark, [(name,) for name in names], f"{column} string")
