"""Check the general operators against brute-force results on small inputs with ties, nulls and hot keys."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from orderlens.errors import ConvergenceWarning, DataError, SchemaError
from orderlens.operators import encoding, ordering, quantiles, sampling
from orderlens.operators.charts import histograms
from orderlens.operators.frames import with_columns, create_local_dataframe
from orderlens.operators.joins import join_lookup
from orderlens.operators.logistic import LogisticSpec, fit_logistic
from orderlens.operators.moments import correlations
from tests import brute_force
from tests.support import assert_same_rows, to_pandas


@pytest.fixture
def chance():
    return np.random.default_rng(11)


@pytest.fixture
def frame_of(spark):
    return lambda data: spark.createDataFrame(
        pa.Table.from_pandas(pd.DataFrame(data), preserve_index=False)
    )


def test_column_quantiles_are_exact_for_any_distribution(frame_of, chance):
    pdf = pd.DataFrame(
        {
            "bunched": 1e9 + chance.normal(size=2000) * 1e-3,
            "two_scales": np.r_[1 + chance.random(1999) * 1e-12, 1.01],
            "far_flung": chance.normal(size=2000)
            * 10.0 ** chance.integers(-300, 300, 2000),
            "tied": chance.choice([-1.0, -0.0, 0.0, 2.0], 2000),
            "gappy": np.where(
                chance.random(2000) < 0.9, np.nan, chance.normal(size=2000)
            ),
            "empty": np.nan,
        }
    )
    probabilities = [0, 0.25, 0.5, 0.999, 1]
    actual = quantiles.column_quantiles(frame_of(pdf), list(pdf), probabilities)
    assert actual.pop("empty") == [None] * 5
    for name, values in actual.items():
        np.testing.assert_allclose(
            values,
            np.nanquantile(pdf[name], probabilities),
            rtol=1e-15 if name == "two_scales" else 1e-12,
        )


def test_group_quantiles_and_grid_handle_small_and_null_groups(frame_of, chance):
    pdf = pd.DataFrame(
        {
            "g": ["big"] * 9000 + ["pair", "pair", "single", None],
            "x": chance.normal(size=9004).round(3),
        }
    )
    counts_df = quantiles.value_counts(frame_of(pdf), ["g"], "x")
    groups = pdf.groupby("g", dropna=False).x
    actual_df = quantiles.group_quantiles(counts_df, ["g"], {"x": 0.3}).select("g", "x")
    assert_same_rows(actual_df, groups.quantile(0.3).reset_index())
    expected_grid = [
        (name, step, values.quantile(step / 40))
        for name, values in groups
        for step in range(1, 40)
    ]
    assert_same_rows(
        quantiles.quantile_grid(counts_df, ["g"], 40),
        pd.DataFrame(expected_grid, columns=["g", "step", "quantile"]),
    )


def test_running_totals_accumulate_across_range_partitions(frame_of, chance):
    pdf = pd.DataFrame(
        {
            "g": chance.choice(2, 20_000, p=[0.9, 0.1]),
            "x": chance.random(20_000),
            "w": chance.integers(9, size=20_000),
        }
    )
    partitioned_df = ordering.assign_range_partitions(frame_of(pdf), ["g"], "x")
    assert partitioned_df.where("g = 0").select("_range").distinct().count() > 2
    groups = pdf.sort_values("x", ascending=False).groupby("g").w
    expected = pdf.assign(
        w_tied=pdf.w, w_total=groups.transform("sum"), w_through=groups.cumsum()
    )
    assert_same_rows(
        ordering.add_running_totals(partitioned_df, ["g"], "x", ["w"], descending=True),
        expected,
    )


def test_expand_duplicates_distributes_hot_row_across_tasks(spark):
    counts_df = create_local_dataframe(
        spark, "k long, copies long", [(1, 30_001), (2, 1)]
    )
    expanded_pdf = to_pandas(
        with_columns(
            ordering.expand_duplicates(counts_df, block=2), task="spark_partition_id()"
        )
    )
    assert sorted(expanded_pdf.copy_no[expanded_pdf.k == 1]) == list(range(1, 30_002))
    assert list(expanded_pdf.copy_no[expanded_pdf.k == 2]) == [1]
    assert expanded_pdf.task.value_counts().max() < 15_000


@pytest.mark.parametrize(
    ("limit", "strategy"), [(10, "BroadcastHashJoin"), (1, "SortMergeJoin")]
)
def test_join_lookup_broadcasts_only_small_lookups(frame_of, limit, strategy, capsys):
    pdf = pd.DataFrame({"k": [1] * 50 + [2, 3], "n": range(52)})
    lookup_pdf = pd.DataFrame({"k": [1, 2], "v": ["a", "b"]})
    joined_df = join_lookup(
        frame_of(pdf),
        frame_of(lookup_pdf),
        ["k"],
        "n",
        how="left",
        max_broadcast_rows=limit,
    )
    joined_df.explain()
    assert strategy in capsys.readouterr().out
    assert_same_rows(joined_df, pdf.merge(lookup_pdf, how="left"))


def test_correlations_use_pairwise_complete_rows_and_are_stable_with_large_offsets(
    frame_of, chance
):
    x = chance.normal(size=5000).round(2)
    pdf = pd.DataFrame(
        {
            "x": x,
            "far": 1e9 + x + chance.normal(size=5000),
            "gappy": np.where(x > 0.5, np.nan, x**2),
            "flat": 0.1,
        }
    )
    expected = (pdf - pdf.median()).corr()
    pairs = correlations(frame_of(pdf.sort_values("x")), list(pdf)).collect()
    assert len(pairs) == 10
    for left, right, row_count, r in pairs:
        assert row_count == len(pdf[[left, right]].dropna())
        assert r == (
            None
            if "flat" in (left, right)
            else pytest.approx(expected[left][right], rel=1e-6)
        )


def test_constant_column_is_binned_around_its_value(frame_of):
    bins = sorted(
        histograms(frame_of({"x": [3.0, 3.0, None]}), {"x": "x"}, bins=2).collect()
    )
    assert bins == [("x", 0, 2.5, 3.0, 0), ("x", 1, 3.0, 3.5, 2)]


def test_stratified_split_is_exact_and_folds_are_balanced(spark):
    df = spark.range(20_003).selectExpr(
        "id - 50 AS order_item_id", "int(id < 2) AS rare", "int(id % 3 = 0) AS common"
    )
    for split in sampling.fit_splits(
        df.union(df.where("common = 1")), "order_item_id", ["rare", "common"]
    ):
        assigned_pdf = to_pandas(split.assign(df))
        assert (
            list(assigned_pdf.is_test)
            == list(brute_force.is_test(assigned_pdf, split.target))
            == list(assigned_pdf.part == -1)
        )
        train_pdf = assigned_pdf[~assigned_pdf.is_test]
        assert (
            np.ptp(
                pd.crosstab(train_pdf.part, train_pdf[split.target]).to_numpy(), axis=0
            )
            <= 1
        ).all()


def test_split_rejects_non_binary_target(spark):
    with pytest.raises(DataError, match="y must be 0 or 1"):
        sampling.fit_splits(spark.range(5).selectExpr("id", "id AS y"), "id", ["y"])


def test_sample_is_independent_of_partitioning(spark):
    df = spark.range(30_000).selectExpr("IF(id % 3 = 0, -1, id) AS k")
    sample, repartitioned_sample = (
        sorted(sampling.uniform_sample(input_df, 900).collect())
        for input_df in (df, df.repartition(3))
    )
    assert sample == repartitioned_sample and len(sample) == 900
    assert sample.count((-1,)) == pytest.approx(300, abs=50)


def test_top_label_grouping_breaks_ties_by_label_and_merges_existing_other_category(
    frame_of,
):
    df = frame_of(
        {
            "tied": list("ccbbaad"),
            "clash": ["Other"] * 3 + list("xxyz"),
            "few": ["p"] * 7,
        }
    )
    vocabularies = encoding.fit_vocabularies(df, [], ["tied", "clash", "few"], top=2)
    assert [vocabulary.lines for vocabulary in vocabularies] == [
        {"a": 2, "b": 2, "Other": 3},
        {"Other": 5, "x": 2},
        {"p": 7},
    ]
    with pytest.raises(DataError, match="more than 3 labels"):
        encoding.fit_vocabularies(df, ["tied"], max_labels=3)
    with pytest.raises(SchemaError, match="few_grouped_p"):
        encoding.indicator_names(vocabularies, beside=["few_grouped_p"])


def test_high_cardinality_labels_are_encoded_in_code_point_order(frame_of, chance):
    pdf = pd.DataFrame(
        {
            "id": range(9000),
            "wide": [f"é{n}" for n in chance.permutation(9000) % 5000],
            "few": "x",
        }
    )
    encoded_df, cardinalities = encoding.with_label_codes(
        frame_of(pdf), ["wide", "few"], frame_of(pdf.assign(few="y")), "id"
    )
    assert cardinalities == {"wide": 5001, "few": 2}
    assert_same_rows(encoded_df, pdf.assign(wide=pdf.wide.rank(method="dense"), few=0))
    assert len(encoding.fit_vocabularies(frame_of(pdf), ["wide"])[0].labels) == 5000


def generate_mixed_points(rng, count):
    return np.column_stack(
        [rng.normal(size=(count, 3)), rng.integers(0, 2, (count, 3))]
    ).astype(np.float32)


def test_logistic_fit_converges_from_poor_initial_coefficients_and_warns_on_separation(
    frame_of, chance
):
    x = chance.normal(size=200)
    noisy_labels = (chance.random(200) < brute_force.sigmoid(x)).astype(int)
    df = frame_of(
        {
            "x": np.r_[x, x],
            "actual": np.r_[noisy_labels, x > 0],
            "part": np.repeat([0, 1], 200),
        }
    ).coalesce(1)

    def build_design_matrix(batch):
        return np.column_stack([np.ones(batch.num_rows), batch["x"]])

    specs = {
        "noisy": LogisticSpec([0], np.array([2.0, -3.0])),
        "separable": LogisticSpec([1], np.zeros(2), ridge=0),
    }
    with pytest.warns(ConvergenceWarning, match="separable"):
        fits = fit_logistic([(df, build_design_matrix)], specs, max_passes=12)
    assert fits["noisy"].converged and not fits["separable"].converged
    expected, _ = brute_force.logistic(np.column_stack([np.ones(200), x]), noisy_labels)
    np.testing.assert_allclose(fits["noisy"].coefficients, expected, atol=1e-7)
