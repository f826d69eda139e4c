import hashlib
import math
from collections import Counter

import pytest

from riskloom.operators import sampling
from tests.helpers import collect_sorted


def make_population(spark, n):
    return spark.range(n).selectExpr("id * 7 - 50 AS id", "int(id % 9 = 0) AS label")


@pytest.mark.parametrize(
    "n, fraction, size",
    [
        (0, 0.5, 0),
        (1, 0.5, 1),
        (15, 0.2, 3),
        (9, 0, 0),
        (9, 1, 9),
        (200_001, 0.5, 100_001),
    ],
)
def test_sample_selects_first_rows_in_hash_order(spark, n, fraction, size):
    df = make_population(spark, n)
    sorted_ids = sorted(
        range(-50, n * 7 - 50, 7),
        key=lambda key: hashlib.md5(f"42:{key}".encode()).hexdigest(),
    )
    sampled_ids = (
        df.where(sampling.in_sample(df, "id", fraction)).toArrow()["id"].to_pylist()
    )
    assert set(sampled_ids) == set(sorted_ids[:size])


def test_rows_with_duplicate_keys_are_sampled_together(spark):
    df = spark.range(30).selectExpr("id % 3 AS id")
    assert df.where(sampling.in_sample(df, "id", 0.5)).count() == 10


def test_folds_are_stratified_and_depend_on_seed_but_not_partitioning(spark):
    def folds(df, seed=42):
        return collect_sorted(
            df.withColumn(
                "fold", sampling.fold_number(df, "id", 5, label="label", seed=seed)
            )
        )

    df = make_population(spark, 1003)
    assignments = folds(df)
    assert assignments == folds(df.repartition(7)) != folds(df, seed=1)
    for label in (0, 1):
        fold_sizes = Counter(
            fold for _, row_label, fold in assignments if row_label == label
        )
        assert (
            set(fold_sizes) == set(range(5))
            and max(fold_sizes.values()) - min(fold_sizes.values()) <= 1
        )


def test_fewer_rows_than_folds_leave_some_folds_empty(spark):
    df = make_population(spark, 3)
    assert df.select(sampling.fold_number(df, "id", 10)).distinct().count() == 3


def test_balanced_sample_keeps_all_minority_rows_and_is_empty_for_single_class(spark):
    df = make_population(spark, 90)
    assert sampling.class_sizes(
        df.where(sampling.in_balanced_sample(df, "id", "label")), "label"
    ) == {0: 10, 1: 10}
    single_class_df = df.where("label = 0")
    assert single_class_df.where(
        sampling.in_balanced_sample(single_class_df, "id", "label")
    ).isEmpty()


def test_class_weights_give_each_class_half_the_total(spark):
    df = make_population(spark, 90)
    weighted_df = df.withColumn(
        "weight", sampling.class_weight(sampling.class_sizes(df, "label"), "label")
    )
    assert all(
        math.isclose(total, 45)
        for _, total in weighted_df.groupBy("label").sum("weight").collect()
    )


def test_invalid_parameters_raise_value_error(spark):
    with pytest.raises(ValueError, match="fraction"):
        sampling.in_sample(make_population(spark, 1), "id", 1.5)
    with pytest.raises(ValueError, match="2 folds"):
        sampling.fold_number(make_population(spark, 1), "id", 1)
