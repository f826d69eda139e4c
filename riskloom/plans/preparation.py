"""Feature cleaning, encoding, scaling and selection jobs."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.features.applicant_matrix import (
    FIXED_FEATURES,
    compute_matrix,
    load_labelled_matrix,
)
from riskloom.features.applications import IS_LABELLED, IS_NEW, DATE_SENTINEL_COLUMNS
from riskloom.features.model_inputs import FormInputs, MatrixInputs
from riskloom.functions.numeric import LOWER_BOUND, UPPER_BOUND
from riskloom.operators.categories import (
    apply_code_table,
    build_code_table,
    fit_vocabulary,
    one_hot_sparse,
)
from riskloom.operators.cleaning import clean_numeric_columns
from riskloom.operators.reshape import feature_rows, replace_slots_with_names
from riskloom.operators.scaling import Scaler, feature_moments
from riskloom.operators.selection import anova_scores, mark_from_median, names_where
from riskloom.runtime import checkpoint, ensure_min_partitions
from riskloom.sources.manifest import Manifest
from riskloom.sources.schemas import (
    APPLICANT_KEY,
    APPLICATION_NUMERIC_COLUMNS,
    APPLICATION_TABLES,
    APPLICATION_STRING_COLUMNS,
    LABEL_COLUMN,
    LOAN_KEY,
    text_columns,
)
from riskloom.sources.store import Store
from riskloom.sources.tables import read_table, read_tables


def clean_extremes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    lower: float = LOWER_BOUND,
    upper: float = UPPER_BOUND,
) -> DataFrame:
    """Write training applications with NaN, infinities and date sentinels set to null and extreme values clipped.

    Returns one row per application and numeric column, with the application's counts of nulled and clipped values.
    """
    applications = ensure_min_partitions(
        read_table(spark, data_dir, "application_train")
    )
    cleaned_df = clean_numeric_columns(
        applications, APPLICATION_NUMERIC_COLUMNS, DATE_SENTINEL_COLUMNS, lower, upper
    )
    saved_df = Store.open(spark, output).write_table("cleaned_applications", cleaned_df)
    return feature_rows(
        saved_df,
        APPLICATION_NUMERIC_COLUMNS,
        [APPLICANT_KEY],
        ["n_nulled", "n_clipped"],
    )


def factorize(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Label-encode the string columns of ``previous_application`` in order of first appearance; nulls become -1.

    The value-to-code mapping is written to the ``codes`` table.
    """
    previous_applications = read_table(spark, data_dir, "previous_application")
    columns = text_columns(previous_applications.schema)
    code_table = Store.open(spark, output).write_table(
        "codes", build_code_table(previous_applications, columns, [LOAN_KEY])
    )
    return apply_code_table(previous_applications, LOAN_KEY, columns, code_table)


def one_hot_fitted(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a ``vocabulary`` on training applications, then use it to one-hot encode new applications.

    Returns one row per new application and string column. ``slot`` is the active index in a vector of size
    ``width``; it is null if the value is null or ``unseen``.
    """
    store = Store.open(spark, output)
    train_df, test_df = read_tables(spark, data_dir, APPLICATION_TABLES).values()
    store.write_document(
        "vocabulary", fit_vocabulary(train_df, APPLICATION_STRING_COLUMNS)
    )
    return one_hot_sparse(test_df, [APPLICANT_KEY], store.read_document("vocabulary"))


def preprocess_applications(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit preprocessing on training applications, save it as ``preparation`` and apply it to new applications.

    Numeric columns are cleaned, imputed and standardised; categorical columns are imputed and one-hot encoded. The
    matrix is saved as ``prepared``. Returns one row per application and numeric feature or active one-hot indicator.
    """
    store = Store.open(spark, output)
    tables = read_tables(spark, data_dir, APPLICATION_TABLES)
    store.write_document(
        "preparation", FormInputs.fit(tables["application_train"]).to_document()
    )
    inputs = FormInputs.from_document(store.read_document("preparation"))
    matrix = inputs.of_applications(tables["application_test"]).save(store, "prepared")
    long_df = matrix.cells(APPLICANT_KEY).where(
        f"slot < {len(inputs.preparation.scaler.kept)} OR value = 1"
    )
    return replace_slots_with_names(long_df, matrix.names, "feature").withColumnRenamed(
        "value", "feature_value"
    )


def preprocess(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean, impute and standardise the applicant matrix.

    Saves the matrix as ``standardised`` and the fitted preprocessing as ``preparation``. Returns one row per feature
    with its missing and clipped counts, fitted mean and standard deviation, whether it was dropped because all
    values were missing, and its z-score range.
    """
    store = Store.open(spark, output)
    matrix, vocabularies = load_labelled_matrix(spark, data_dir)
    moments = checkpoint(feature_moments(matrix))
    scaler = Scaler.from_moments(matrix.names, moments.collect())
    scaler.transform(matrix).save(store, "standardised")
    store.write_document(
        "preparation", MatrixInputs(vocabularies, scaler).to_document()
    )
    return scaler.describe(moments)


def preprocess_apply(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a scaler on labelled applicants, then use it to standardise new applicants' features.

    The full matrix is saved as ``new_applicants``. Returns one row per applicant and feature in
    ``FIXED_FEATURES``; dropped features are null.
    """
    store = Store.open(spark, output)
    matrix, vocabularies = compute_matrix(
        read_tables(spark, data_dir), f"{IS_LABELLED} OR {IS_NEW}"
    )
    inputs = MatrixInputs(vocabularies, Scaler.fit(matrix.where(IS_LABELLED)))
    store.write_document("preparation", inputs.to_document())
    scaler = MatrixInputs.from_document(store.read_document("preparation")).scaler
    saved_matrix = scaler.transform(matrix.where(IS_NEW)).save(store, "new_applicants")
    return saved_matrix.select(FIXED_FEATURES).feature_rows(APPLICANT_KEY)


def select_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank the standardised features by ANOVA F-score and select those at or above the median.

    Saves the reduced matrix as ``selected`` and its feature list as the ``manifest`` file. Returns the ranking.
    """
    store = Store.open(spark, output)
    matrix, _ = load_labelled_matrix(spark, data_dir)
    scaler = Scaler.fit(matrix)
    scores = checkpoint(
        mark_from_median(
            anova_scores(scaler.transform(matrix), LABEL_COLUMN), "f_score"
        )
    )
    selected_features = names_where(scores, "selected", scaler.kept)
    scaler.select(selected_features).transform(matrix).save(store, "selected")
    Manifest.of_features(selected_features).write_file(store, "manifest")
    return scores
