"""Tests for source mixing: target allocation, schedule proportionality and sampling."""

from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from tallyfold.llm import jobs, sql
from tallyfold.llm.mixing import (
    allocate_capped_targets,
    mix_sources,
    build_slot_schedule,
)
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_matches_sql, to_sorted_rows, settings

# Sorted by code point, the sources get weights 5, 2, 1 and 5. The first is too small to fill its share.
SOURCES = ["Z"] * 2 + ["a"] * 60 + ["é"] * 50 + [None] * 38
ROWS = [
    (n, generate_text(n, 10 + n % 30), None, source) for n, source in enumerate(SOURCES)
]


def test_job_sizes_match_sql_and_targets_are_met(spark, small_data):
    usage = jobs.source_mix(spark, small_data).toArrow()
    sizes = usage.select(["doc_id", "size", "source_size"])
    assert_matches_sql(sizes, sql.DOCUMENT_SIZES, small_data)
    by_source = usage.to_pandas().groupby("source")
    assert by_source.taken.sum().tolist() == pytest.approx(
        by_source.target.first().tolist(), abs=0.5
    )


def test_redistributes_excess_until_targets_are_within_caps():
    assert allocate_capped_targets([5, 2, 1, 0], [10, 55, 900, 900], Fraction(100)) == [
        10,
        55,
        35,
        0,
    ]
    assert allocate_capped_targets([1, 1], [3, 0], Fraction(100)) == [3, 0]


@pytest.mark.parametrize("blocks", [[5000, 0, 2000, 1, 1000], [1], [0, 3]])
def test_every_schedule_prefix_is_proportional(spark, blocks):
    slots = build_slot_schedule(spark, blocks).toPandas().sort_values("slot")
    assert slots.slot.is_unique
    for source_no, n_blocks in enumerate(blocks):
        mask = (slots.source_no == source_no).to_numpy()
        assert slots.block[mask].tolist() == list(range(n_blocks))
        assert (
            np.abs(
                mask.cumsum() - np.arange(1, len(mask) + 1) * n_blocks / len(mask)
            ).max()
            < 6
        )


def test_spans_fill_fixed_size_blocks_and_sum_to_targets(spark):
    mix = mix_sources(documents(spark, ROWS), [5, 2, 1], block_words=16)
    usage, spans = (df.toPandas().fillna("none") for df in (mix.usage(), mix.spans))
    remaining = usage["size"].sum() - 3 * 21
    targets = {
        "Z": 3 * 21,
        "a": remaining * 2 / 8,
        "é": remaining / 8,
        "none": remaining * 5 / 8,
    }
    assert usage.groupby("source").target.first().to_dict() == pytest.approx(targets)
    assert spans.groupby("source").n_words.sum().to_dict() == pytest.approx(
        targets, abs=0.5
    )
    repeats = (usage.taken / usage["size"]).groupby(usage.source)
    assert repeats.max().max() == 3 and (repeats.max() - repeats.min()).max() <= 1

    by_slot = spans.sort_values("position").groupby("slot")
    assert (by_slot.n_words.sum() != 16).sum() <= len(
        targets
    ) and by_slot.source.nunique().max() == 1
    assert (
        by_slot.n_words.cumsum().sort_index() == spans.position + spans.n_words
    ).all()
    assert (spans.first_word + spans.n_words <= spans["size"]).all()


def test_mix_depends_on_seed_but_not_partitioning(spark):
    def collect_doc_ids(docs_df, seed):
        return [
            row.doc_id
            for row in mix_sources(docs_df, [5, 2, 1], seed=seed).documents().collect()
        ]

    baseline = collect_doc_ids(documents(spark, ROWS), 0)
    with settings(spark, {"spark.sql.shuffle.partitions": 7}):
        assert (
            collect_doc_ids(documents(spark, ROWS[::-1]).repartition(3), 0) == baseline
        )
    assert (
        collect_doc_ids(documents(spark, ROWS), 1) != baseline
        and Counter(baseline)[0] == 3
    )


def test_excludes_sources_without_weight(spark):
    usage_df = mix_sources(
        documents(spark, ROWS), {"a": 1, None: 1}, budget=0.1
    ).usage()
    assert to_sorted_rows(usage_df.where("taken > 0").select("source").distinct()) == [
        ("a",),
        (None,),
    ]


def test_single_source_of_edge_case_rows_is_sampled_once(spark):
    docs_df = add_conflicting_columns(
        documents(spark, make_edge_case_rows()),
        "size slot position row row_key target id",
    )
    mix = mix_sources(docs_df, [1])
    word_counts = [
        (doc_id, len(split_words(text))) for doc_id, text in make_edge_case_rows()
    ]
    assert sort_rows(mix.usage().select("doc_id", "taken").collect()) == sort_rows(
        word_counts
    )
    non_empty_rows = [row for row in docs_df.collect() if split_words(row.text)]
    assert sort_rows(mix.documents().collect()) == sort_rows(non_empty_rows)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_corpus_without_words_returns_empty_mix(spark, rows):
    mix = mix_sources(documents(spark, rows), [1])
    assert mix.documents().count() == 0 and mix.usage().where(
        "taken = 0"
    ).count() == len(rows)
