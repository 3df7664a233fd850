"""Iterative solver for x = b + Ax with sparse, non-negative A, used for random walks on graphs."""

import math
from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweir.session import overridden, get_shuffle_parallelism
from clickweir.workspace import materialize_with_metric, materialize_with_metrics

STEPS_PER_PASS = 10
TOLERANCE = 1e-11
MAX_PASSES = 1_000
MIN_LINKS_PER_TASK = 10_000

# The delta of each step in a pass. `x0` is the pass's initial value and `x<n>` its n-th iterate.
_DELTA_EXPRS = [f"(x{step + 1} - x{step})" for step in range(STEPS_PER_PASS)]
_LAST_ITERATE_COLUMN = f"x{STEPS_PER_PASS}"


def solve_fixed_point(terms: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Return `node` and `value` such that each value is the sum of its node's terms.

    A term (`node`, `source`, `weight`) is `weight` times the value of `source`, or just `weight`
    where `source` is null. Every source must be a node with at least one term.

    Each step is one join and one aggregation. A pass runs several steps as a single job and
    materializes them to shared storage. Reduced rank extrapolation (Sidi, 2008), which needs only
    dot products, then combines the iterates into a much better initial value for the next pass.
    The solver stops when a step changes no value by more than `tolerance`, which is relative for
    values above 1 and absolute otherwise.
    """
    spark = terms.sparkSession
    links, link_count = materialize_with_metric(_build_links(terms), F.count("*"))
    num_partitions = min(
        get_shuffle_parallelism(spark),
        max(1, math.ceil(link_count / MIN_LINKS_PER_TASK)),
    )
    # The steps have the same shape and no filters, so these optimizations only add planning time.
    conf_overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.constraintPropagation.enabled": "false",
        "spark.sql.shuffle.partitions": str(num_partitions),
    }
    with overridden(spark, conf_overrides):
        # Cached blocks lost with an executor are recomputed from the materialized links.
        links_by_origin = links.repartition(num_partitions, "origin").persist()
        try:
            return _iterate_until_converged(links_by_origin, tolerance)
        finally:
            links_by_origin.unpersist()


def _iterate_until_converged(links: DataFrame, tolerance: float) -> DataFrame:
    values = links.filter("is_own").select("node", F.col("constant").alias("x0"))
    metric_exprs = [
        F.expr(
            f"max(abs{_DELTA_EXPRS[-1]} / greatest({_LAST_ITERATE_COLUMN}, 1)) AS change"
        )
    ] + [
        F.expr(f"sum({_DELTA_EXPRS[i]} * {_DELTA_EXPRS[j]}) AS dot_{i}_{j}")
        for i in range(STEPS_PER_PASS)
        for j in range(i + 1)
    ]
    best_residual = np.inf
    for _ in range(MAX_PASSES):
        iterates, metrics = materialize_with_metrics(
            _iterate(links, values), metric_exprs
        )
        if (metrics["change"] or 0.0) <= tolerance:
            return iterates.select(
                "node", F.greatest(_LAST_ITERATE_COLUMN, F.lit(0.0)).alias("value")
            )
        weights, residual = _compute_extrapolation(metrics)
        # Plain iteration always converges, so extrapolate only if it halves the best residual.
        initial_expr = _LAST_ITERATE_COLUMN
        if residual < best_residual / 2:
            best_residual = residual
            initial_expr += "".join(
                f" + {w:.17e}D * {d}" for w, d in zip(weights, _DELTA_EXPRS[1:])
            )
        values = iterates.selectExpr("node", f"{initial_expr} AS x0")
    raise ArithmeticError(
        f"values still change by {metrics['change']:.3g} after the last pass"
    )


def _build_links(terms: DataFrame) -> DataFrame:
    """Sum terms per node and source. Every node gets a self-link (`is_own`) with its constant."""
    is_constant = F.col("source").isNull()
    self_links = terms.select("node", F.lit(0.0).alias("weight"))
    return (
        terms.unionByName(self_links, allowMissingColumns=True)
        .groupBy("node", F.coalesce("source", "node").alias("origin"))
        .agg(
            F.sum(F.when(is_constant, 0.0).otherwise(F.col("weight"))).alias("weight"),
            F.sum(F.when(is_constant, F.col("weight")).otherwise(0.0)).alias(
                "constant"
            ),
        )
        .withColumn("is_own", F.col("node") == F.col("origin"))
    )


def _iterate(links: DataFrame, values: DataFrame) -> DataFrame:
    """Run one pass, adding `x1`, `x2` and so on. Self-links carry earlier iterates forward.

    The links are shuffled once for all passes, and each step's output is already partitioned by
    the next join key.
    """
    previous_iterates = []
    for step in range(STEPS_PER_PASS):
        previous_iterates.append(
            F.expr(f"max(x{step}) FILTER (WHERE is_own) AS x{step}")
        )
        values = (
            links.join(
                values.withColumnRenamed("node", "origin").hint("shuffle_hash"),
                "origin",
            )
            .groupBy("node")
            .agg(
                *previous_iterates,
                F.expr(f"sum(constant + weight * x{step}) AS x{step + 1}"),
            )
        )
    return values


def _compute_extrapolation(
    dot_products: Mapping[str, float],
) -> tuple[np.ndarray, float]:
    """Find the weighted mean of a pass's iterates that minimizes the residual.

    Returns the coefficients for adding each delta except the first to the last iterate, and the
    residual norm.
    """
    steps = range(STEPS_PER_PASS)
    gram = np.array(
        [[dot_products[f"dot_{max(i, j)}_{min(i, j)}"] for j in steps] for i in steps]
    )
    scale = 1 / np.sqrt(gram.diagonal())
    # The deltas are nearly collinear, so a small ridge term keeps the solution stable.
    regularized_gram = gram * np.outer(scale, scale) + 1e-13 * np.eye(STEPS_PER_PASS)
    weights = np.linalg.solve(regularized_gram, scale) * scale
    weights /= weights.sum()
    return -np.cumsum(weights)[:-1], float(np.sqrt(abs(weights @ gram @ weights)))
