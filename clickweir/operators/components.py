"""Connected components of a graph in which every node has exactly one outgoing edge."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweir.operators.lookup import join_lookup, salted_join
from clickweir.workspace import materialize, materialize_with_metric


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `component` (the smallest node in it) and the component's `size`.

    `edges` has the columns `node` and `link`. Every `link` must also appear as a `node`; a node
    with no successor points to itself. Each component then contains exactly one cycle and is
    labelled by the smallest node on it. Pointer jumping doubles the traversed path length in each
    iteration, so a chain of n nodes takes about log2(n) iterations.
    """
    # `ahead` is the end of the traversed path, `least` the smallest node on it, and `label` the
    # smallest on its second half.
    paths = materialize(
        edges.select(
            "node",
            F.col("link").alias("ahead"),
            F.col("node").alias("least"),
            F.col("node").alias("label"),
        )
    )
    unconverged = True
    while unconverged:
        next_paths = paths.select(
            F.col("node").alias("ahead"),
            *[
                F.col(name).alias(f"onward_{name}")
                for name in ("ahead", "least", "label")
            ],
        )
        # Once every label matches that of the next path, each next path covers its whole cycle.
        doubled_paths = join_lookup(paths, next_paths, ["ahead"]).select(
            "node",
            F.col("onward_ahead").alias("ahead"),
            F.least("least", "onward_least").alias("least"),
            F.col("onward_least").alias("label"),
            (F.col("label") != F.col("onward_label")).alias("unsettled"),
        )
        paths, unconverged = materialize_with_metric(
            doubled_paths, F.count_if("unsettled")
        )
    node_labels = paths.select("node", "label")
    components = node_labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return salted_join(node_labels, components, ["label"]).drop("label")
