"""Jobs that impute missing values in applications."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from riskloom.functions import sql
from riskloom.functions.numeric import clip
from riskloom.operators.impute import fill_missing, fit_means, fit_modes
from riskloom.operators.impute_neighbours import (
    KNNCategoricalImputer,
    impute_by_neighbour_mean,
    impute_by_neighbour_vote,
)
from riskloom.operators.impute_regression import IterativeImputer, impute_by_regression
from riskloom.operators.matrix import FEATURES, FeatureMatrix
from riskloom.operators.reshape import feature_rows, melt, replace_slots_with_names
from riskloom.operators.scaling import Scaler
from riskloom.sources.schemas import (
    APPLICANT_KEY,
    APPLICATION_NUMERIC_COLUMNS,
    APPLICATION_TABLES,
    APPLICATION_STRING_COLUMNS,
)
from riskloom.sources.store import Store
from riskloom.sources.tables import read_table, read_tables

# Columns that are good predictors of each other: external scores, loan amounts and applicant age.
RELATED_COLUMNS = (
    "ext_source_1",
    "ext_source_2",
    "ext_source_3",
    "amt_credit",
    "amt_annuity",
    "amt_goods_price",
    "days_birth",
)

# KNN distance features: the only external score that is almost always populated, applicant age and loan amount.
SIMILARITY_COLUMNS = ("ext_source_2", "days_birth", "amt_credit")


def impute_mean(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute missing numeric values in the test set with the training means, and save the ``means`` and the result.

    Columns with no training values are recorded as dropped and left null. Returns one row per application and column.
    """
    store = Store.open(spark, output)
    train_df, test_df = read_tables(spark, data_dir, APPLICATION_TABLES).values()
    means = fit_means(train_df, APPLICATION_NUMERIC_COLUMNS)
    store.write_document(
        "means",
        {
            "means": means,
            "dropped": [name for name, mean in means.items() if mean is None],
        },
    )
    imputed_df = store.write_table("filled_applications", fill_missing(test_df, means))
    return feature_rows(
        imputed_df, APPLICATION_NUMERIC_COLUMNS, [APPLICANT_KEY], ["n_filled"]
    )


def impute_mode(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute missing categorical values in the training set with each column's mode, and save the ``modes``."""
    applications_df = read_table(spark, data_dir, "application_train").select(
        APPLICANT_KEY, *APPLICATION_STRING_COLUMNS
    )
    modes = fit_modes(applications_df, APPLICATION_STRING_COLUMNS)
    Store.open(spark, output).write_document("modes", modes)
    return fill_missing(applications_df, modes)


def impute_iterative(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[str] = RELATED_COLUMNS,
    sweeps: int = 10,
) -> DataFrame:
    """Impute missing numeric values in the training set by iteratively regressing each of ``columns`` on the others."""
    applications_df = read_table(spark, data_dir, "application_train").select(
        APPLICANT_KEY, *columns
    )
    return impute_by_regression(applications_df, columns, sweeps)


def impute_iterative_apply(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    columns: Sequence[str] = tuple(APPLICATION_NUMERIC_COLUMNS),
    sweeps: int = 10,
    ridge: float = 1.0,
) -> DataFrame:
    """Impute missing numeric values in the test set with iterative ridge regressions fitted on the training set.

    The regressions use standardised values and are saved as ``imputer``. The result is written to
    ``filled_applications`` on the original scale; columns with no training values are null. Returns one row per
    application and column, with an ``imputed`` flag.
    """
    store = Store.open(spark, output)
    clipped_exprs = {column: clip(sql.name(column)) for column in columns}
    tables = read_tables(spark, data_dir, APPLICATION_TABLES).values()
    train_matrix, test_matrix = (
        FeatureMatrix.of(df, clipped_exprs, [APPLICANT_KEY]).materialize()
        for df in tables
    )
    scaler = Scaler.fit(train_matrix)
    fitted_imputer = IterativeImputer.fit(
        scaler.transform(train_matrix, fill=False), sweeps, ridge
    )
    store.write_document(
        "imputer",
        {"scaler": scaler.to_document(), "regressions": fitted_imputer.to_document()},
    )

    document = store.read_document("imputer")
    scaler = Scaler.from_document(document["scaler"])
    imputer = IterativeImputer.from_document(document["regressions"])
    test_matrix = test_matrix.with_column(
        "sent", expr(test_matrix.values_of(imputer.names))
    )
    estimated_matrix = scaler.restore(
        imputer.transform(scaler.transform(test_matrix, fill=False))
    )
    merged_matrix = estimated_matrix.with_features(
        f"zip_with(sent, {FEATURES}, (own, fill) -> coalesce(own, fill))", imputer.names
    )
    imputed_names_expr = f"filter({sql.texts(imputer.names)}, (name, slot) -> sent[slot] IS NULL) AS imputed"
    imputed_df = store.write_table(
        "filled_applications",
        merged_matrix.to_columns(columns)
        .selectExpr("*", imputed_names_expr)
        .drop("sent"),
    )
    long_df = feature_rows(imputed_df, columns, [APPLICANT_KEY], ["imputed"])
    return long_df.withColumn("imputed", expr("array_contains(imputed, feature)"))


def impute_knn(
    spark: SparkSession,
    data_dir: str,
    *,
    column: str = "ext_source_3",
    similarity_columns: Sequence[str] = SIMILARITY_COLUMNS,
    k: int = 5,
) -> DataFrame:
    """Impute ``column`` (an external score by default) with the mean of the ``k`` nearest neighbours with a value."""
    return impute_by_neighbour_mean(
        read_table(spark, data_dir, "application_train"),
        APPLICANT_KEY,
        column,
        similarity_columns,
        k,
    )


def impute_knn_category(
    spark: SparkSession,
    data_dir: str,
    *,
    column: str = "occupation",
    group_columns: Sequence[str] = ("income_kind", "education_level"),
    k: int = 5,
) -> DataFrame:
    """Impute ``column`` with the mode of the ``k`` applicants nearest in age who match on ``group_columns``."""
    applications_df = read_table(spark, data_dir, "application_train")
    return impute_by_neighbour_vote(
        applications_df, APPLICANT_KEY, column, "days_birth", group_columns, k
    )


def impute_knn_apply(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    similarity_columns: Sequence[str] = SIMILARITY_COLUMNS,
    k: int = 5,
) -> DataFrame:
    """Impute all missing categorical values in the test set with the mode of the ``k`` nearest training neighbours.

    The donor rows and their scaling parameters are saved as ``imputer``, and the result as ``filled_applications``.
    Returns one row per application and string column, with an ``imputed`` flag.
    """
    store = Store.open(spark, output)
    train_df, test_df = read_tables(spark, data_dir, APPLICATION_TABLES).values()
    KNNCategoricalImputer.fit(
        train_df, APPLICANT_KEY, APPLICATION_STRING_COLUMNS, similarity_columns
    ).save(store, "imputer")
    imputed_df = store.write_table(
        "filled_applications",
        KNNCategoricalImputer.load(store, "imputer").transform(
            test_df, APPLICANT_KEY, k
        ),
    )
    long_df = melt(
        imputed_df, APPLICATION_STRING_COLUMNS, [APPLICANT_KEY, "imputed"], "string"
    )
    return replace_slots_with_names(
        long_df, APPLICATION_STRING_COLUMNS, "column_name"
    ).selectExpr(
        APPLICANT_KEY,
        "column_name",
        "value AS category",
        "array_contains(imputed, column_name) AS imputed",
    )
