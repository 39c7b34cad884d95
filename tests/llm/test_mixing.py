import math
import re
from collections import Counter
from fractions import Fraction

import pytest

from caseledger.llm import queries
from caseledger.llm.mixing import mix_sources, temperature_weights
from caseledger.schemas import DOUBLE, STRING, build_schema
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, with_conflicting_columns
from tests.support import (
    make_df,
    get_physical_plan,
    collect_rows,
    settings,
    collect_tuples,
)

WEIGHT = build_schema(source=STRING, weight=DOUBLE)


def make_corpus_df(spark, **sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return documents(
        spark, [{"doc_id": n, "source": source} for n, source in enumerate(sources)]
    )


def make_weights_df(spark, *pairs):
    return make_df(spark, WEIGHT, [dict(zip(WEIGHT.names, pair)) for pair in pairs])


def compute_ideal_counts(weights, sizes, num_slots):
    """Allocate ``num_slots`` slots by weight, redistributing the excess from exhausted sources."""
    active, counts = dict(weights), {}
    while True:
        free_slots, total_weight = num_slots - sum(counts.values()), sum(
            active.values()
        )
        quotas = {
            name: free_slots * weight / total_weight for name, weight in active.items()
        }
        if not (
            exhausted := {
                name: sizes[name] for name in active if quotas[name] > sizes[name]
            }
        ):
            return counts | quotas
        counts |= exhausted
        active = {
            name: weight for name, weight in active.items() if name not in exhausted
        }


def assert_proportional_mix(rows, weights=None):
    """Assert that each slot has one block within its window and source drift is under one block."""
    blocks = {row["slot"]: row for row in rows}
    weights = weights or {row["source"]: row["share"] for row in rows}
    sizes = Counter(row["source"] for row in blocks.values())
    scheduled = Counter()
    assert all(row["selected"] for row in rows)
    assert sorted(blocks) == list(range(len(blocks)))
    assert len({row["position"] for row in rows}) == len(rows)
    for slot, row in sorted(blocks.items()):
        assert (
            row["release"] <= slot < row["deadline"]
            and row["block"] == scheduled[row["source"]]
        )
        scheduled[row["source"]] += 1
        ideal_counts = compute_ideal_counts(weights, sizes, slot + 1)
        assert all(
            abs(scheduled[name] - count) < 1 for name, count in ideal_counts.items()
        )
    return scheduled


def test_high_weight_source_respects_release_times(spark):
    # Sorting by deadline alone would schedule "a" several blocks ahead of its target share.
    small_sources = dict.fromkeys("bcdefghijk", 10)
    weights_df = make_weights_df(spark, ("a", 10), *zip(small_sources, [1] * 10))
    mixed_df = mix_sources(make_corpus_df(spark, a=500, **small_sources), weights_df)
    assert assert_proportional_mix(collect_rows(mixed_df)) == {
        "a": 500,
        **small_sources,
    }
    assert not re.search(
        "Python|Pandas|MapInArrow|SinglePartition", get_physical_plan(mixed_df)
    )


@pytest.mark.parametrize("block_size", [1, 4])
def test_maintains_uneven_weights_across_periods(spark, block_size):
    docs_df = make_corpus_df(spark, a=400, b=400, c=400, d=400)
    weights_df = make_weights_df(spark, ("a", 7), ("b", 5), ("c", 4), ("d", 1))
    mixed_rows = collect_rows(mix_sources(docs_df, weights_df, block_size, period=17))
    assert assert_proportional_mix(mixed_rows)["a"] == 400 / block_size
    assert set(Counter(row["slot"] for row in mixed_rows).values()) == {block_size}
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        rerun_df = mix_sources(
            docs_df.repartition(5), weights_df, block_size, period=17
        )
        assert collect_tuples(rerun_df, "doc_id", "position") == collect_tuples(
            mixed_rows, "doc_id", "position"
        )


def test_skewed_source_does_not_drift_from_target_weights(spark):
    sizes = {"hot": 3800} | {f"site{n}": 400 for n in range(19)}
    docs_df = make_corpus_df(spark, **sizes)
    mixed_rows = collect_rows(mix_sources(docs_df, temperature_weights(docs_df)))
    weights = {name: math.sqrt(size) for name, size in sizes.items()}
    prefix_counts = Counter(row["source"] for row in mixed_rows if row["slot"] < 8000)
    assert all(
        abs(prefix_counts[name] - 8000 * w / sum(weights.values())) < 1
        for name, w in weights.items()
    )
    assert assert_proportional_mix(mixed_rows, weights) == sizes


def test_segmented_schedule_matches_single_pass_schedule(spark):
    # Low-weight sources stay pending across many segments, and sources run out at different points.
    weights = dict(
        zip("abcdefghijkl", [997, 431, 430, 211, 97, 53, 13, 11, 7, 3, 2, 1])
    )
    sizes = dict(zip(weights, [150, 200, 31, 120, 9, 40, 3, 12, 1, 5, 2, 7]))

    def compute_stream_length(name, num_blocks):
        return sum(
            min(sizes[s], Fraction(num_blocks * w, weights[name]))
            for s, w in weights.items()
        )

    pending = sorted(
        (
            math.ceil(compute_stream_length(name, block + 1)),
            name,
            block,
            math.floor(compute_stream_length(name, block)),
        )
        for name, size in sizes.items()
        for block in range(size)
    )
    expected = []
    for slot in range(len(pending)):
        pending.remove(
            next_block := next(block for block in pending if block[-1] <= slot)
        )
        expected.append((slot, *next_block))
    mixed_df = mix_sources(
        make_corpus_df(spark, **sizes),
        make_weights_df(spark, *weights.items()),
        period=12,
    )
    assert (
        collect_tuples(mixed_df, "slot", "deadline", "source", "block", "release")
        == expected
    )


def test_tiny_source_is_scheduled_without_truncating_stream(spark):
    docs_df = make_corpus_df(spark, big=900, tiny=1)
    mixed_df = mix_sources(
        docs_df, make_weights_df(spark, ("big", 1), ("tiny", 1e-9)), period=200
    )
    shares = collect_tuples(
        mixed_df.select("source", "share", "selected").distinct(), "share", "selected"
    )
    assert shares == [(1e-9 / (1 + 1e-9), True), (1 / (1 + 1e-9), True)]
    with pytest.raises(ValueError, match="period"):
        mix_sources(docs_df, temperature_weights(docs_df), period=1)


def test_default_period_scales_with_source_count(spark):
    docs_df = make_corpus_df(spark, **{f"site{n}": 1 for n in range(510)})
    mixed_rows = collect_rows(mix_sources(docs_df, temperature_weights(docs_df)))
    assert {row["share"] for row in mixed_rows} == {1 / 510}
    assert len(assert_proportional_mix(mixed_rows)) == 510


def test_excludes_sources_with_invalid_or_missing_weights(spark):
    weights = [
        ("a", 1),
        ("a", 2),
        ("b", 1),
        ("c", 0),
        ("d", math.nan),
        ("e", None),
        ("absent", 9),
    ]
    mixed_df = mix_sources(
        make_corpus_df(spark, a=3, b=1, c=1, d=1, e=1, f=1),
        make_weights_df(spark, *weights),
    )
    scheduled = [(0, "a", 0.75), (1, "a", 0.75), (2, "a", 0.75), (3, "b", 0.25)]
    excluded = [(None, source, None) for source in "cdef"]
    assert collect_tuples(mixed_df, "slot", "source", "share") == excluded + scheduled
    assert mixed_df.where("selected").count() == 4


def test_handles_edge_case_rows(spark):
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_DOCUMENTS), "Slot", "key", "order", "quota"
    )
    mixed_rows = collect_rows(mix_sources(docs_df, temperature_weights(docs_df)))
    assert collect_tuples(mixed_rows, "doc_id", "text") == collect_tuples(
        EDGE_CASE_DOCUMENTS, "doc_id", "text"
    )
    assert (
        set(assert_proportional_mix(mixed_rows)) == {None, "web", "books"}
        and mixed_rows[0]["quota"] == "clash"
    )
    empty_df = documents(spark, [])
    assert collect_rows(mix_sources(empty_df, temperature_weights(empty_df))) == []


def test_corpus_is_interleaved_proportionally(spark, data_dir):
    assert (
        len(
            assert_proportional_mix(
                collect_rows(queries.source_mixture(spark, data_dir))
            )
        )
        > 1
    )
