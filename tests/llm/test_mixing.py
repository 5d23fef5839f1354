import random
from collections import Counter
from dataclasses import replace
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from closebook.llm.apportionment import allocate_capped_shares, allocate_sainte_lague
from closebook.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.llm.corpus import make_documents, with_conflicting_columns

RECIPE = MixConfig((3, 1, 2), budget=1.5, max_repeats=2, block_words=10, shard_docs=40)


@given(
    st.lists(st.tuples(st.integers(0, 15), st.integers(0, 40)), min_size=1, max_size=6),
    st.integers(0, 120),
)
@settings(deadline=None, max_examples=300)
def test_sainte_lague_allocates_by_highest_quotient(parties, seats):
    expected = [0] * len(parties)
    for _ in range(seats):
        if eligible := [
            party
            for party, (votes, cap) in enumerate(parties)
            if votes and expected[party] < cap
        ]:
            expected[
                max(
                    eligible,
                    key=lambda party: Fraction(
                        parties[party][0], 2 * expected[party] + 1
                    ),
                )
            ] += 1
    votes, caps = np.array(parties).T
    assert allocate_sainte_lague(votes, seats, caps).tolist() == expected


def test_sainte_lague_scales_to_trillions_of_seats():
    assert allocate_sainte_lague(
        np.array([3, 1]), 4 * 10**12, np.array([10**13] * 2)
    ).tolist() == [3 * 10**12, 10**12]


def test_redistributes_excess_until_no_cap_is_exceeded():
    assert allocate_capped_shares(
        [3, 1, 2, 0], Fraction(120), [Fraction(cap) for cap in (30, 99, 50, 99)]
    ) == [30, 40, 50, 0]


@pytest.fixture(scope="module")
def docs(spark):
    """Build a corpus with sources of 400, 8,000, 1,200 and 2,400 words (names in code point order, null last)."""
    sources = ["Z"] * 10 + ["a"] * 200 + ["é"] * 30 + [None] * 60
    texts = [
        "\n".join(f"{doc_id}.{pos}" for pos in range(17 + 46 * (doc_id % 2)))
        for doc_id in range(len(sources))
    ]
    rows = [
        (doc_id, texts[doc_id], None, source) for doc_id, source in enumerate(sources)
    ]
    random.Random(0).shuffle(rows)
    return make_documents(spark, rows)


def test_plan_meets_source_targets_and_output_matches_plan(docs):
    plan = plan_mix(docs, RECIPE).collect()
    targets = {
        "Z": (400, 800),
        "a": (8000, 10_000),
        "é": (1200, 2400),
        None: (2400, 4800),
    }
    assert {row.source: (row.source_size, row.target) for row in plan} == targets
    assert all(
        sum(row.taken for row in plan if row.source == source) == target
        for source, (_, target) in targets.items()
    )
    assert len(plan) == 300 and all(
        row.size <= row.taken <= 2 * row.size for row in plan
    )
    assert sum(row.taken % row.size != 0 for row in plan) <= 2 * 200 / RECIPE.shard_docs

    mixed_df = mix_sources(docs.repartition(3), RECIPE)
    expected = Counter(
        tuple(row.text.split()[start:end])
        for row in plan
        for start, end in row.passages
    )
    assert (
        mixed_df.columns == docs.columns
        and Counter(tuple(row.text.split()) for row in mixed_df.collect()) == expected
    )


def test_seed_controls_block_sampling_and_unweighted_sources_are_excluded(docs):
    config = replace(RECIPE, weights={"a": 3, None: 1}, budget=0.25)
    first_plan, second_plan = (
        plan_mix(docs, replace(config, seed=seed)).filter("taken > 0").collect()
        for seed in (0, 1)
    )
    assert {row.doc_id for row in first_plan} != {row.doc_id for row in second_plan}
    for plan in (first_plan, second_plan):
        assert sum((Counter({row.source: row.taken}) for row in plan), Counter()) == {
            "a": 2250,
            None: 750,
        }


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, None, "hollow"),
        (2, " ", None, "a"),
        (3, "x y", "en", "a"),
        (3, "x y", "en", "a"),
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, [*rows, (None, " z " * 200_000)])
    )
    large_budget_config = MixConfig((1,), budget=9, max_repeats=2)
    plan_df = plan_mix(docs_df, large_budget_config).orderBy("doc_id")
    expected_sizes = [(200_000, 400_000), (0, 0), (0, 0), (2, 4), (2, 4)]
    assert plan_df.select("size", "taken", "shard").collect() == [
        (*pair, "extra") for pair in expected_sizes
    ]
    assert Counter(mix_sources(docs_df, large_budget_config).collect()) == Counter(
        docs_df.collect()[2:] * 2
    )
    assert (
        mix_sources(docs_df.limit(0), RECIPE).isEmpty()
        and plan_mix(docs_df.limit(1), RECIPE).first().taken == 0
    )


@pytest.mark.parametrize("shared_id", [None, 7])
def test_duplicate_ids_are_spread_across_shards_and_plan_is_order_independent(
    spark, shared_id
):
    rows = [
        (shared_id, " ".join(f"{i}.{pos}" for pos in range(37))) for i in range(400)
    ]
    config = replace(RECIPE, budget=0.5)
    forward_plan, reversed_plan = (
        plan_mix(make_documents(spark, input_rows), config).collect()
        for input_rows in (rows, rows[::-1])
    )
    assert {row.text: row.passages for row in forward_plan} == {
        row.text: row.passages for row in reversed_plan
    }
    # Each shard partially samples at most two documents, so more than two implies multiple shards.
    assert sum(0 < row.taken < row.size for row in forward_plan) > 2
