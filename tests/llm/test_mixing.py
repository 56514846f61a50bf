"""Test source mixing targets against exact water-filling, and check that sampling meets them."""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction
from itertools import cycle

import pytest

from flightstar.llm import jobs
from flightstar.llm.mixing import (
    assign_cyclic_weights,
    mix_sources,
    plan_mix,
    water_fill,
)
from tests.builders import make_dataframe
from tests.compare import to_sorted_tuples
from tests.llm.corpora import TEXT_SCHEMA, read_input_table

SOURCE_TEXT_SCHEMA = {**TEXT_SCHEMA, "source": "string"}
WEIGHT_SCHEMA = {"source": "string", "weight": "double"}


def compute_exact_targets(sizes, weights, budget, max_epochs):
    targets, uncapped = {}, set(sizes)
    while True:
        level = (budget - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        over_cap = {
            source
            for source in uncapped
            if level * weights[source] > max_epochs * sizes[source]
        }
        if not over_cap:
            return targets | {source: level * weights[source] for source in uncapped}
        targets, uncapped = (
            targets | {source: max_epochs * sizes[source] for source in over_cap},
            uncapped - over_cap,
        )


def test_source_mix_meets_exact_targets_without_python_udfs(spark, medium_dir):
    sizes = defaultdict(dict)
    for row in read_input_table(medium_dir, "documents").to_pylist():
        sizes[row["source"]][row["doc_id"]] = len(row["text"].encode().split())
    totals = {source: sum(doc_sizes.values()) for source, doc_sizes in sizes.items()}
    weights = dict(zip(sorted(sizes), cycle((3, 1, 2))))
    targets = compute_exact_targets(
        totals, weights, Fraction(3, 2) * sum(totals.values()), 2
    )

    result_df = jobs.source_mix(spark, medium_dir)
    for source, rows in result_df.toPandas().groupby("source"):
        assert dict(zip(rows.doc_id, rows["size"])) == sizes[source] and set(
            rows.source_size
        ) == {totals[source]}
        assert list(rows.target.unique()) == [pytest.approx(float(targets[source]))]
        assert abs(rows.taken.sum() - targets[source]) <= rows["size"].max() / 2
        assert rows.copies.max() <= min(2, rows.copies.min() + 1) and rows.taken.equals(
            rows.copies * rows["size"]
        )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(name in plan for name in ("Python", "Pandas", "Arrow"))


@pytest.mark.parametrize(
    ("budget", "wanted"),
    [(30, [10, 10, 10, 0]), (150, [20, 60, 70, 0]), (900, [20, 60, 200, 0])],
)
def test_water_fill_redistributes_excess_until_no_source_exceeds_cap(
    spark, budget, wanted
):
    sources_df = make_dataframe(
        spark,
        [(10, 1.0), (30, 1.0), (100, 1.0), (500, 0.0)],
        {"source_size": "long", "weight": "double"},
    )
    assert [
        target for _, _, target in to_sorted_tuples(water_fill(sources_df, budget, 2))
    ] == pytest.approx(wanted)


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    docs_df = make_dataframe(
        spark,
        [(1, "", source) for source in (None, "é", "b", "B", "", "b")],
        SOURCE_TEXT_SCHEMA,
    )
    assert dict(assign_cyclic_weights(docs_df, (3, 1, 2)).collect()) == {
        "": 3,
        "B": 1,
        "b": 2,
        "é": 3,
        None: 1,
    }


def test_plan_mix_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (1, "a b", None),
        (1, "a b", None),
        (None, "c\td", None),
        (2, None, ""),
        (3, "e f g h i j", "unlisted"),
    ]
    docs_df = make_dataframe(spark, rows, SOURCE_TEXT_SCHEMA).selectExpr(
        "*", "'mine' AS key", "'mine' AS plan", "'mine' AS size"
    )
    weights = make_dataframe(
        spark, [(None, 1.0), (None, 0.5), ("", 1.0)], WEIGHT_SCHEMA
    )
    assert to_sorted_tuples(
        plan_mix(docs_df, weights),
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "key",
    ) == [
        (None, 2, 6, 12.0, 4, "mine"),
        (1, 2, 6, 12.0, 4, "mine"),
        (1, 2, 6, 12.0, 4, "mine"),
        (2, 0, 0, 0.0, 0, "mine"),
        (3, 6, 6, 0.0, 0, "mine"),
    ]


def test_mix_depends_on_seed_but_not_partitioning(spark):
    docs_df = make_dataframe(
        spark, [(n, "word", "s") for n in range(100)], SOURCE_TEXT_SCHEMA
    )
    weights = make_dataframe(spark, [("s", 1.0)], WEIGHT_SCHEMA)
    baseline, repartitioned, reseeded = (
        to_sorted_tuples(mix_sources(df, weights, 1.25, seed=seed))
        for df, seed in ((docs_df, 0), (docs_df.repartition(5), 0), (docs_df, 1))
    )
    assert baseline == repartitioned != reseeded and (
        len(baseline),
        len(set(baseline)),
    ) == (125, 100)
