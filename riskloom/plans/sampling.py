"""Jobs that split and rebalance training applications. Results are deterministic for a given input and seed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from riskloom.features.applications import IS_LABELLED
from riskloom.features.model_inputs import HOLDOUT_FRACTION
from riskloom.operators.sampling import (
    SEED,
    class_sizes,
    class_weight,
    fold_number,
    in_balanced_sample,
    in_sample,
)
from riskloom.runtime import run_concurrently
from riskloom.sources.schemas import APPLICANT_KEY, LABEL_COLUMN
from riskloom.sources.tables import read_table


def random_split(
    spark: SparkSession, data_dir: str, *, fraction: float = 0.5, seed: int = SEED
) -> DataFrame:
    """Assign exactly ``fraction`` of the applicants, rounded up, to ``current`` and the rest to ``reference``."""
    applicants = read_table(spark, data_dir, "application_train")
    is_current = in_sample(applicants, APPLICANT_KEY, fraction, seed=seed)
    return applicants.select(
        APPLICANT_KEY, when(is_current, "current").otherwise("reference").alias("side")
    )


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    *,
    fraction: float = HOLDOUT_FRACTION,
    seed: int = SEED
) -> DataFrame:
    """Hold out exactly ``fraction`` of each class, rounded up, preserving the default rate in both splits."""
    labelled_df = _load_labelled_applicants(spark, data_dir)
    is_holdout = in_sample(
        labelled_df, APPLICANT_KEY, fraction, label=LABEL_COLUMN, seed=seed
    )
    return labelled_df.withColumn(
        "side", when(is_holdout, "holdout").otherwise("train")
    )


def assign_folds(
    spark: SparkSession,
    data_dir: str,
    *,
    n_plain: int = 10,
    n_stratified: int = 5,
    seed: int = SEED
) -> DataFrame:
    """Assign labelled applicants to cross-validation folds, both unstratified and stratified by label."""
    labelled_df = _load_labelled_applicants(spark, data_dir)
    plain_fold, stratified_fold = run_concurrently(
        spark,
        lambda: fold_number(labelled_df, APPLICANT_KEY, n_plain, seed=seed),
        lambda: fold_number(
            labelled_df, APPLICANT_KEY, n_stratified, label=LABEL_COLUMN, seed=seed
        ),
    )
    return labelled_df.withColumns(
        {"fold_plain": plain_fold, "fold_stratified": stratified_fold}
    )


def undersample(spark: SparkSession, data_dir: str, *, seed: int = SEED) -> DataFrame:
    """Flag as ``kept`` the training rows retained by undersampling the majority class to the minority class size.

    The holdout set is split off first. It must preserve its true default rate, so it is neither resampled nor returned.
    """
    labelled_df = _load_labelled_applicants(spark, data_dir)
    train_df = labelled_df.where(
        ~in_sample(
            labelled_df, APPLICANT_KEY, HOLDOUT_FRACTION, label=LABEL_COLUMN, seed=seed
        )
    )
    return train_df.withColumn(
        "kept", in_balanced_sample(train_df, APPLICANT_KEY, LABEL_COLUMN, seed=seed)
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled applicant a class ``weight`` so that both classes have the same total weight."""
    labelled_df = _load_labelled_applicants(spark, data_dir)
    return labelled_df.withColumn(
        "weight", class_weight(class_sizes(labelled_df, LABEL_COLUMN), LABEL_COLUMN)
    )


def _load_labelled_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "application_train")
        .where(IS_LABELLED)
        .select(APPLICANT_KEY, LABEL_COLUMN)
    )
