"""Helpers for inspecting a DataFrame's physical plan."""

import re


def get_grouping_columns(df):
    """Return the grouping columns of all aggregations, which key their per-task hash tables."""
    plan = df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    keys = re.findall(r"^Keys \[\d+\]: (.*)", plan, re.MULTILINE)
    return set(re.findall(r"(\w+)#", " ".join(keys)))


def count_shuffled_rows(df):
    """Execute the query and return the row count written by each shuffle, upstream first."""

    def iter_shuffle_counts(node):
        if node.nodeName().endswith("QueryStage"):
            yield from iter_shuffle_counts(node.plan())
        for index in range(node.children().size()):
            yield from iter_shuffle_counts(node.children().apply(index))
        if node.nodeName() == "Exchange":
            yield node.metrics().apply("shuffleRecordsWritten").value()

    df.collect()
    return list(
        iter_shuffle_counts(df._jdf.queryExecution().executedPlan().executedPlan())
    )
