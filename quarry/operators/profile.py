"""First checks after loading: row count, column count and column names per table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name, n_rows, n_cols, column_names``.

    Column metadata comes from each schema; rows are counted by one
    aggregate per table (Parquet answers it from row-group metadata).
    """
    parts = []
    for name, df in tables.items():
        cols = df.columns
        parts.append(
            df.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("table_name"),
                "n_rows",
                F.lit(len(cols)).cast("int").alias("n_cols"),
                F.array(*[F.lit(c) for c in cols]).cast("array<string>").alias("column_names"),
            )
        )
    return reduce(DataFrame.unionByName, parts)
