"""Helpers for inspecting shuffles in a DataFrame's physical plan."""

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame


def plan_text(df: DataFrame) -> str:
    """Return the formatted physical plan, including each operator's input columns."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_shuffles(df: DataFrame, column: str = "") -> int:
    """Count the shuffles in the plan, optionally only those whose input includes `column`."""
    exchange_inputs = re.findall(r"\(\d+\) Exchange\nInput(.*)", plan_text(df))
    return sum(f"{column}#" in input_cols for input_cols in exchange_inputs)


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Collect a small DataFrame and return the total shuffle bytes written."""

    def sum_shuffle_bytes(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_bytes(node.plan())
        metric = node.metrics().get("shuffleBytesWritten")
        children = node.children()
        child_bytes = sum(
            sum_shuffle_bytes(children.apply(i)) for i in range(children.size())
        )
        return child_bytes + (metric.get().value() if metric.isDefined() else 0)

    df.collect()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan().executedPlan())
