"""Apply a pandas function to each of many small series."""

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def apply_per_series(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    func: Callable[[pd.DataFrame], pd.DataFrame | None],
    result_schema: str,
) -> DataFrame:
    """Apply `func` to each series and prepend the series key columns to its result.

    Each series is loaded into one task's memory, so it must already be reduced to a bounded size,
    such as one row per day. Rows are sorted first, which makes results bit-for-bit reproducible.

    Args:
        func: Returns the result rows for a series, or None if there are none.
        result_schema: DDL schema of the columns that `func` returns.
    """
    schema = StructType(
        [*(df.schema[key] for key in by), *StructType.fromDDL(result_schema)]
    )

    def apply(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        result = func(pdf.sort_values(list(order_by), ignore_index=True))
        return pd.DataFrame() if result is None else result.assign(**dict(zip(by, key)))

    return df.groupBy(*by).applyInPandas(apply, schema)
