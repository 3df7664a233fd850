"""License detection using an exact set-similarity join between text blocks and templates.

A block matches a template if it contains at least a threshold fraction of the template's distinct
words. Both are sorted by ascending document frequency. A match must then include a word from the
template's short prefix, so common words never generate candidates. Length and positional filters
prune further, and the remaining candidates are verified. The filters have no false negatives,
blocks are never shuffled, and everything runs in the JVM.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.llm.license_templates import LICENSE_TEMPLATES, LicenseTemplate
from clickweir.llm.rows import document_key, sanitized_text
from clickweir.llm.words import split_phrase, extract_words
from clickweir.operators.lookup import join_lookup, narrowed_to
from clickweir.workspace import materialize

CONTAINMENT_THRESHOLD = 0.85
MIN_BLOCK_STEP = 32

# Bounds the size of the word counts collected to the driver and of the broadcast index.
MAX_TEMPLATE_WORDS = 20_000


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    containment: float = CONTAINMENT_THRESHOLD,
) -> DataFrame:
    """Scan `docs` for license notices and return each row's `doc_id`, `n_words` and:

    - `matches`: every matching block-template pair, as `block_start`, `label` and `containment`;
    - `places`: the exact occurrences of verbatim templates, as `start` and `label`;
    - `labels`: the distinct labels of the matches, sorted;
    - `score`: the highest containment among the matches, or 0.

    Word offsets are zero-based. Blocks are sliding windows two strides long, where the stride is
    the length of the longest template but at least MIN_BLOCK_STEP. Every notice is therefore fully
    contained in some block, regardless of text length. Null and empty texts have no words and no
    matches. All rows are returned, including those with a null or duplicate `doc_id`; other
    columns are ignored. Empty input produces empty output.
    """
    template_words = [split_phrase(template.wording) for template in templates]
    if not 0 < containment <= 1:
        raise ValueError("the containment must be above 0 and at most 1")
    if (
        not template_words
        or not all(template_words)
        or sum(map(len, template_words)) > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"templates need a word each and at most {MAX_TEMPLATE_WORDS} in all"
        )
    vocabulary = sorted({word for words in template_words for word in words})

    texts = docs.select(document_key(), "text")
    words_col = extract_words(sanitized_text()).alias("words")
    profiles = materialize(
        texts.select("key", words_col).select(
            "key",
            F.size("words").cast("long").alias("n_words"),
            F.array_intersect(_word_array_literal(vocabulary), "words").alias("tokens"),
        )
    )
    doc_frequency = dict(
        profiles.select(F.explode("tokens")).groupBy("col").count().collect()
    )
    token_order = sorted(vocabulary, key=lambda word: doc_frequency.get(word, 0))

    template_table = _build_template_table(
        docs.sparkSession, templates, token_order, containment
    )
    # A text with no prefix token cannot match, so avoid tokenizing it again.
    tokens = profiles.select("key", F.explode("tokens").alias("prefix_token"))
    candidates = tokens.join(
        F.broadcast(_build_prefix_index(template_table)), "prefix_token", "left_semi"
    )
    stride = max(MIN_BLOCK_STEP, *map(len, template_words))
    blocks = _build_overlapping_blocks(
        narrowed_to(texts, candidates, ["key"]).select("key", words_col),
        token_order,
        stride,
    )
    doc_matches = materialize(
        _aggregate_document_matches(_containment_join(blocks, template_table))
    )
    matches = F.coalesce("matches", F.array())
    return join_lookup(profiles.drop("tokens"), doc_matches, ["key"]).select(
        "key.doc_id",
        "n_words",
        matches.alias("matches"),
        F.coalesce("places", F.array()).alias("places"),
        F.sort_array(F.array_distinct(matches["label"])).alias("labels"),
        F.coalesce(F.array_max(matches["containment"]), F.lit(0.0)).alias("score"),
    )


def _word_array_literal(words: Sequence[str]) -> Column:
    return F.split(F.lit(" ".join(words)), " ")


def _build_overlapping_blocks(
    texts: DataFrame, token_order: Sequence[str], stride: int
) -> DataFrame:
    """Split texts into overlapping blocks, with their template words as `tokens`, rarest first."""
    last_start = F.greatest(F.size("words") - stride - 1, F.lit(0))
    return (
        texts.withColumn(
            "present", F.array_intersect(_word_array_literal(token_order), "words")
        )
        .withColumn(
            "block_start", F.explode(F.sequence(F.lit(0), last_start, F.lit(stride)))
        )
        .withColumn("block", F.slice("words", F.col("block_start") + 1, 2 * stride))
        .withColumn("tokens", F.array_intersect("present", "block"))
        .select("key", "block_start", "block", "tokens")
    )


def _build_template_table(
    spark: SparkSession,
    templates: Sequence[LicenseTemplate],
    token_order: Sequence[str],
    containment: float,
) -> DataFrame:
    """Return each template with its tokens, rarest first, and the minimum overlap (`needed`)."""
    rank = {word: i for i, word in enumerate(token_order)}

    def to_struct(template: LicenseTemplate) -> Column:
        words = split_phrase(template.wording)
        tokens = sorted(set(words), key=rank.get)
        return F.struct(
            F.lit(template.label).alias("label"),
            F.lit(template.verbatim).alias("verbatim"),
            _word_array_literal(words).alias("wording"),
            _word_array_literal(tokens).alias("template_tokens"),
            F.lit(math.ceil(Fraction(str(containment)) * len(tokens))).alias("needed"),
        )

    entries = spark.tvf.posexplode(F.array(*map(to_struct, templates)))
    return entries.select(F.col("pos").alias("template_no"), "col.*")


def _build_prefix_index(templates: DataFrame) -> DataFrame:
    """Index enough of each template's rarest tokens that any match must contain at least one."""
    prefix = F.slice(
        "template_tokens", 1, F.size("template_tokens") - F.col("needed") + 1
    )
    return templates.select(
        "template_no", "needed", F.explode(prefix).alias("prefix_token")
    )


def _containment_join(blocks: DataFrame, templates: DataFrame) -> DataFrame:
    prefix_index = _build_prefix_index(templates)
    # Use an outer explode so Spark does not infer a filter that would recompute the tokens.
    probes = blocks.select("*", F.posexplode_outer("tokens").alias("position", "token"))
    prefix_filter = F.col("token") == F.col("prefix_token")
    length_filter = F.size("tokens") >= F.col("needed")
    positional_filter = F.size("tokens") - F.col("position") >= F.col("needed")
    # Emit each pair only at its rarest shared token to avoid duplicates.
    return (
        probes.join(
            F.broadcast(prefix_index), prefix_filter & length_filter & positional_filter
        )
        .join(F.broadcast(templates.drop("needed")), "template_no")
        .withColumn("common", F.array_intersect("tokens", "template_tokens"))
        .filter(
            (F.size("common") >= F.col("needed"))
            & (F.get("common", 0) == F.col("token"))
        )
        .withColumn("containment", F.size("common") / F.size("template_tokens"))
    )


def _aggregate_document_matches(pairs: DataFrame) -> DataFrame:
    def match_verbatim_at(_: Column, offset: Column) -> Column:
        is_exact_match = F.slice("block", offset + 1, F.size("wording")) == F.col(
            "wording"
        )
        start = (F.col("block_start") + offset).cast("long")
        return F.when(is_exact_match, F.struct(start.alias("start"), "label"))

    verbatim_matches = F.when(
        F.col("verbatim"), F.array_compact(F.transform("block", match_verbatim_at))
    )
    match = F.struct("block_start", "label", "containment")
    return (
        pairs.withColumn("place", F.explode_outer(verbatim_matches))
        .filter(~F.col("verbatim") | F.col("place").isNotNull())
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_set(match)).alias("matches"),
            F.sort_array(F.collect_set("place")).alias("places"),
        )
    )
