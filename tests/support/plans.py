"""Inspect Spark physical plans for shuffled columns and operator row counts."""

import re

from pyspark.sql import DataFrame


def get_shuffle_columns(df: DataFrame, partitioning: str) -> list[list[str]]:
    """Return the input columns of each Exchange whose arguments start with ``partitioning``."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    inputs = re.findall(
        rf"\) Exchange\nInput \[\d+\]: (.*)\nArguments: {re.escape(partitioning)}", plan
    )
    return [re.findall(r"(\w+)#", columns) for columns in inputs]


def get_map_in_arrow_row_counts(df: DataFrame) -> list[int]:
    """Return the output row count of each ``mapInArrow`` operator. ``df`` must already have been collected."""
    row_counts = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.nodeName() == "MapInArrow":
            row_counts.append(node.metrics().apply("pythonNumRowsReceived").value())
        stack.extend(node.children().apply(i) for i in range(node.children().size()))
    return row_counts
