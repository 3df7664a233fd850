"""Connected components of an arbitrary graph, using min-neighbour hooking and contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweir.operators.lookup import join_lookup
from clickweir.workspace import materialize_with_metric


def connected_components(
    edges: DataFrame, previous_roots: DataFrame | None = None
) -> DataFrame:
    """Map each `node` in the (`one`, `other`) edges to `root`, the smallest node in its component.

    Root nodes are omitted. If `previous_roots` is given, the edges must connect roots from that
    result. Every two iterations at least halve the number of unfinished components, and no step
    collects all of a node's neighbours in one task.
    """
    roots = previous_roots
    while True:
        edges, edge_count = materialize_with_metric(
            edges.filter(F.col("one") != F.col("other"))
            .select(
                F.greatest("one", "other").alias("one"),
                F.least("one", "other").alias("other"),
            )
            .distinct(),
            F.count("*"),
        )
        parents = edges.groupBy(F.col("one").alias("node")).agg(
            F.min("other").alias("root")
        )
        if not edge_count:
            return parents if roots is None else roots
        roots = _compress_paths(
            parents if roots is None else roots.unionByName(parents)
        )
        edges = replace_with_root(
            replace_with_root(edges, roots, "one"), roots, "other"
        )


def replace_with_root(df: DataFrame, roots: DataFrame, column: str) -> DataFrame:
    """Replace each node in `column` with its root."""
    lookup = roots.select(F.col("node").alias(column), F.col("root").alias("_root"))
    joined = join_lookup(df, lookup, [column])
    return joined.withColumn(column, F.coalesce("_root", column)).select(*df.columns)


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Apply pointer jumping until all nodes point to roots; each iteration halves every path."""
    changed = True
    while changed:
        grandparents = replace_with_root(
            parents.withColumn("parent", F.col("root")), parents, "root"
        )
        parents, changed = materialize_with_metric(
            grandparents, F.count_if(F.col("root") != F.col("parent"))
        )
    return parents.drop("parent")
