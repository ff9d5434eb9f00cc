"""Helpers for inspecting Spark physical plans and their metrics."""

import contextlib
import io
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, DataFrameWriter


def executed_plan(frame: DataFrame) -> str:
    """Execute ``frame`` and return its final physical plan as text."""
    frame.collect()
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        frame.explain()
    return stdout.getvalue().split("== Initial Plan ==")[0]


def collect_plan_metric(frame: DataFrame, step: str, metric_name: str) -> list[int]:
    """Execute ``frame`` and return the ``metric_name`` value of each plan node named ``step``."""
    frame.collect()
    values = []
    nodes = [frame._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif node.nodeName() == step:
            values.append(node.metrics().apply(metric_name).value())
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return values


def shuffled_rows(frame: DataFrame) -> int:
    """Execute ``frame`` and return the total number of shuffle records written."""
    return sum(collect_plan_metric(frame, "Exchange", "shuffleRecordsWritten"))


@contextlib.contextmanager
def watch_writes(look: Callable[[DataFrame], object]) -> Iterator[list]:
    """Record the result of calling ``look`` on each DataFrame the block writes to Parquet."""
    results = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        results.append(look(writer._df))
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        yield results
