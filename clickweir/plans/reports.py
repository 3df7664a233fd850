"""User, product and traffic reports built from the event archive."""

from pyspark.sql import DataFrame, SparkSession

from clickweir.analytics import (
    audiences,
    navigation,
    products,
    purchases,
    traffic,
    users,
)
from clickweir.plans.run import Run
from clickweir.sources.stored import read_table


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_log")


def _read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "products")


def top_products_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products per action and window by number of distinct customer events.

    Windows are ten minutes long and slide every five minutes. Ties are broken by descending
    product ID.
    """
    return products.get_top_products_per_window(
        _read_events(spark, data_dir), _read_products(spark, data_dir)
    )


def trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten products by day-over-day increase in viewers.

    Viewers are distinct customers, so a single heavy user cannot create a trend. Products with no
    increase are excluded, and ties are broken by descending product ID.
    """
    return products.get_trending_products(
        _read_events(spark, data_dir), _read_products(spark, data_dir)
    )


def product_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's distinct viewers per week and overall (null `week_start`).

    Distinct counts are not additive, but sketches can be merged. One sketch is stored per product
    and day, and longer periods are computed from those sketches alone.
    """
    run = Run(spark, data_dir, "product_reach_approx")
    return products.estimate_reach(
        products.store_viewer_sketches(run.read("event_log"), run.output).read()
    )


def similar_audiences_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs with overlapping audiences for related-product recommendations.

    Pairs are scored by the Jaccard similarity of their viewer sets. The approximate search finds
    nearly all pairs with a similarity of at least 0.2 among products with at least ten viewers.
    """
    return audiences.find_similar_products(_read_events(spark, data_dir))


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active, new and trailing seven-day active customers.

    All counts are exact and based on the event date. Days without events are omitted.
    """
    return users.count_daily_active_users(_read_events(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for customer cohorts defined by first active day.

    `retention` is the fraction of the cohort active on a given day, so it is 1 on the first day.
    Days on which no cohort member is active are omitted.
    """
    return users.compute_cohort_retention(_read_events(spark, data_dir))


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score of each action's ten-minute event count against the previous 36 windows.

    Empty windows are zero-filled and scored too, so outages are detected as well as spikes. The
    score is null when the previous 36 counts have zero variance.
    """
    return traffic.compute_anomaly_scores(_read_events(spark, data_dir))


def heavy_hitters_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users and products that account for roughly 1% or more of all archived rows.

    These hot keys cause data skew, so duplicates and the test account are included. The estimation
    error is less than 0.1% of the total row count.
    """
    return traffic.find_heavy_hitters(_read_events(spark, data_dir))


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per product at each funnel step: view, add to cart and purchase.

    Each step must occur at or after the previous one, with no time limit. `conversion` is the
    fraction of viewers who completed the funnel.
    """
    return purchases.build_conversion_funnel(
        _read_events(spark, data_dir), _read_products(spark, data_dir)
    )


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the customer's preceding views of the product.

    Return the view count and the first and last view within a seven-day lookback window. A view
    can be attributed to multiple purchases.
    """
    return purchases.attribute_purchases(_read_events(spark, data_dir))


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the baskets that contain each pair of products.

    A basket is one customer's purchases on one day. A `lift` above 1 means that the products
    co-occur more often than expected if they were bought independently.
    """
    return purchases.find_basket_pairs(_read_events(spark, data_dir))


def action_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count three-step sequences of view, add-to-cart and purchase actions.

    Steps are a customer's consecutive events across all products, each at most 30 minutes after
    the previous one. Sequences can overlap.
    """
    return navigation.count_three_step_paths(_read_events(spark, data_dir))


def product_navigation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each viewed product in the navigation graph.

    A transition is a view followed within 30 minutes by a view of another product. `score` is the
    product's PageRank over these transitions, and the scores sum to 1.
    """
    return navigation.compute_pagerank(_read_events(spark, data_dir))


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster related products by browsing behaviour, as a proxy for categories.

    Each product is linked to the product most often viewed next. Each connected component is a
    family, identified by its smallest product ID.
    """
    return navigation.cluster_products(_read_events(spark, data_dir))


def purchase_reach_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that a view of each product page eventually leads to any purchase.

    This includes both immediate purchases and those reached through subsequent pages. A session
    ends after 30 minutes without a view or purchase.
    """
    return navigation.compute_purchase_probabilities(_read_events(spark, data_dir))
