"""Test helper for reading shuffle metrics from an executed query plan."""


def count_shuffled_rows(df):
    """Execute a DataFrame and return the total number of shuffle records written."""

    def sum_records_written(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_records_written(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_records_written(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            sum_records_written(children.apply(i)) for i in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    df.collect()
    return sum_records_written(df._jdf.queryExecution().executedPlan())
