"""How many rows a computed DataFrame sent through its shuffles."""

from __future__ import annotations


def shuffled_rows(df) -> int:
    """Computes ``df`` and adds up the rows that all its exchanges wrote."""
    df.collect()

    def walk(node) -> int:
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return walk(node.executedPlan())
        if kind.endswith("QueryStageExec"):
            return walk(node.plan())
        written = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        return (written.get().value() if written.isDefined() else 0) + sum(walk(children.apply(i)) for i in range(children.size()))

    return walk(df._jdf.queryExecution().executedPlan())
