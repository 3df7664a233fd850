"""Test near-duplicate connected components against an all-pairs comparison."""

from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from clickweir.llm.buckets import select_candidate_nodes, build_candidate_stars
from clickweir.llm.components import connected_components
from clickweir.llm.minhash import Banding
from clickweir.llm.near_dedup import BANDING, drop_near_duplicates, find_near_duplicates
from clickweir.session import overridden
from tests.llm.support import (
    LONG_TEXT,
    NO_BROADCAST,
    EDGE_CASE_ROWS,
    make_documents,
    random_text,
    with_clashing_columns,
)
from tests.support import as_multiset, make_df


def shingles(text, shingle_words):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[n : n + shingle_words])
        for n in range(max(len(words) - shingle_words, 0) + 1)
        if words
    }


def reference_components(num_nodes, edges):
    component_ids = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((component_ids[src], component_ids[dst]))
        component_ids = [low if label == high else label for label in component_ids]
    return component_ids


def reference_near_dedup(rows, shingle_words):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    shingle_sets = [shingles(text, shingle_words) for _, text in rows]
    edges = [
        (src, dst)
        for (src, a), (dst, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= 80 * len(a | b)
    ]
    component_ids = reference_components(len(rows), edges)
    return [
        (rows[n][0], len(shingle_sets[n]), rows[root][0], n == root)
        for n, root in enumerate(component_ids)
    ]


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = rng.choice(["x", "y"])
    return " ".join(words)


@pytest.mark.parametrize(("settings", "tile"), [({}, 2**18), (NO_BROADCAST, 2_000)])
def test_components_match_reference_near_similarity_threshold(spark, settings, tile):
    rng = Random(4)
    # Many of these texts are near duplicates of each other but not of their bucket leaders.
    texts = [
        apply_random_edits(random_text(n % 3, 90), rng, rng.randint(1, 4))
        for n in range(240)
    ]
    texts += [
        f"{random_text('passage', 60)} {random_text(n, n % 30)}" for n in range(10, 70)
    ]
    chain_words = random_text("chain", 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    rows = list(
        zip(rng.sample(range(9_999), 500), texts + [random_text("copied", 30)] * 170)
    )
    with overridden(spark, settings):
        result = find_near_duplicates(
            make_documents(spark, rows), shingle_words=4, tile_shingles=tile
        )
        assert as_multiset(result) == as_multiset(reference_near_dedup(rows, 4))


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    rows = [
        (1, "a b c d"),
        (2, "A\tb c D e"),
        (3, "p q r"),
        (4, "p q r s"),
        (5, "é"),
        (6, "É"),
    ]
    result = find_near_duplicates(make_documents(spark, rows), shingle_words=1)
    assert dict(result.select("doc_id", "component_id").collect()) == {
        n: 1 if n == 2 else n for n, _ in rows
    }


def test_handles_edge_case_rows_and_clashing_columns(spark):
    rows = [*EDGE_CASE_ROWS, (None, LONG_TEXT[:-9_000]), (8, "one ID"), (2, "")]
    docs = with_clashing_columns(make_documents(spark, rows))
    expected = reference_near_dedup(rows, 5)
    assert as_multiset(find_near_duplicates(docs)) == as_multiset(expected)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert as_multiset(deduplicated.select("doc_id", "text")) == as_multiset(
        [*set(EDGE_CASE_ROWS), (2, "")]
    )


def test_handles_empty_input_and_rejects_low_recall_banding(spark):
    assert find_near_duplicates(make_documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="would miss"):
        find_near_duplicates(make_documents(spark, []), banding=Banding(collections=6))


def test_sets_colliding_in_any_lsh_table_share_a_candidate_star(spark):
    rng = Random(12)
    keys = [rng.sample(range(150), 6) for _ in range(120)]
    keys += [
        rng.sample(range(145, 152), 4) + rng.sample(range(145), 2) for _ in range(150)
    ]
    rows = [
        (bytes(str(n), "ascii"), half_keys, {"row_no": n})
        for n, half_keys in enumerate(keys)
    ]
    schema = "digest binary, half_keys array<long>, first struct<row_no long>"
    nodes = select_candidate_nodes(make_df(spark, rows, schema))
    row_no_by_node = dict(nodes.select("node", "row_no").collect())
    leaders = {n: {n} for n in range(len(keys))}
    for leader, node in build_candidate_stars(nodes).collect():
        leaders[row_no_by_node[node]].add(row_no_by_node[leader])
    colliding_pairs = [
        (a, b) for a, b in combinations(leaders, 2) if len({*keys[a]} & {*keys[b]}) > 1
    ]
    assert colliding_pairs and all(leaders[a] & leaders[b] for a, b in colliding_pairs)


def test_half_key_collision_rate_matches_false_negative_model():
    rng = np.random.default_rng(5)
    shingle_hashes = rng.integers(2**64, size=(2_000, 100), dtype=np.uint64)
    collisions = BANDING.half_keys(list(shingle_hashes[:, :90])) == BANDING.half_keys(
        list(shingle_hashes[:, 10:])
    )
    collision_prob = 0.8**BANDING.hashes_per_collection
    assert collisions.mean() == pytest.approx(collision_prob, abs=0.01)
    expected_variance = BANDING.collections * collision_prob * (1 - collision_prob)
    assert collisions.sum(axis=1).var() == pytest.approx(expected_variance, rel=0.15)
    assert BANDING.tables == 378 and BANDING.miss_chance(0.8) < 1e-5


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = Random(6)
    edges = [*pairwise(range(60)), *pairwise(rng.sample(range(60, 120), 60))]
    edges += [(199, leaf) for leaf in range(120, 200)]
    edges += [tuple(rng.choices(range(200, 300), k=2)) for _ in range(60)]
    result = connected_components(make_df(spark, edges, "one long, other long"))
    component_ids = reference_components(300, edges)
    assert as_multiset(result) == as_multiset(
        (node, root) for node, root in enumerate(component_ids) if node != root
    )
