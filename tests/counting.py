"""Counting how many rows of a DataFrame a job computes."""

from __future__ import annotations

from pyspark import Accumulator
from pyspark.sql import DataFrame


def counted(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """df and a counter that grows by its rows each time they are computed."""
    seen = df.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count, df.schema), seen
