"""Size-bounded stratified sampling of full texts, for fitting models and dictionaries."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweir.llm.rows import sanitized_text

MAX_LABELS = 512

_HASH_RANGE = 2**62
_OVERSAMPLING_FACTOR = 2
_EXTRA_SAMPLES = 32
_MIN_TEXTS_PER_LABEL = 8


class SampleBound(NamedTuple):
    """Maximum rows and text bytes in a sample, split evenly across labels."""

    rows: int
    bytes: int


class Stratum(NamedTuple):
    """The sampled texts and total row count for one label."""

    texts: list[str]
    population: int


def sample_texts(labelled_docs: DataFrame, bound: SampleBound) -> dict[object, Stratum]:
    """Sample distinct, untruncated texts for each non-null `label`, in hash order.

    The sample is independent of partitioning. Null texts are treated as empty strings. Texts larger
    than an eighth of the per-label byte budget are excluded so they cannot dominate the sample.
    """
    labelled_texts = labelled_docs.filter(F.col("label").isNotNull()).select(
        "label", sanitized_text().alias("text")
    )
    text_bytes = F.octet_length("text")
    text_hash = F.pmod(F.xxhash64("text"), F.lit(_HASH_RANGE))
    label_stats = (
        labelled_texts.groupBy("label")
        .agg(F.count("*"), F.approx_count_distinct(text_hash), F.avg(text_bytes))
        .orderBy("label")
        .take(MAX_LABELS + 1)
    )
    if len(label_stats) > MAX_LABELS:
        raise ValueError(f"there are more than {MAX_LABELS} different labels")
    if not label_stats:
        return {}
    max_rows = max(1, bound.rows // len(label_stats))
    max_bytes = bound.bytes // len(label_stats)

    # Prefilter to about twice the target size, so enforcing the exact limits below sorts few rows.
    cutoffs = []
    for label, _, n_distinct, mean_bytes in label_stats:
        n_candidates = (
            _OVERSAMPLING_FACTOR * min(max_rows, max_bytes / max(mean_bytes, 1))
            + _EXTRA_SAMPLES
        )
        cutoffs += [
            F.lit(label),
            F.lit(int(_HASH_RANGE * min(1, n_candidates / max(n_distinct, 1)))),
        ]
    window = Window.partitionBy("label").orderBy("draw")
    sampled = (
        labelled_texts.filter(text_hash < F.create_map(*cutoffs)[F.col("label")])
        .filter(text_bytes <= max_bytes // _MIN_TEXTS_PER_LABEL)
        .distinct()
        .withColumn("draw", text_hash)
        .withColumns(
            {"rows": F.count("*").over(window), "bytes": F.sum(text_bytes).over(window)}
        )
        .filter((F.col("rows") <= max_rows) & (F.col("bytes") <= max_bytes))
    )
    strata = {label: Stratum([], population) for label, population, _, _ in label_stats}
    for _, label, text in sorted(sampled.select("draw", "label", "text").collect()):
        strata[label].texts.append(text)
    return strata
