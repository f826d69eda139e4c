"""Preprocessing of raw numeric and categorical columns into model features."""

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, Row

from riskloom.functions import sql
from riskloom.operators.categories import (
    MAX_CATEGORIES,
    Vocabulary,
    count_categories,
    indicator_names,
    indicators,
)
from riskloom.operators.matrix import FEATURES, FeatureMatrix
from riskloom.operators.scaling import Scaler
from riskloom.runtime import collect_bounded, run_concurrently


@dataclass(frozen=True)
class TablePreprocessor:
    """Standardises numeric columns and appends unscaled one-hot encodings of categorical columns.

    Null categories are imputed with the column's mode, and unseen categories are encoded as all zeros.
    Columns that were entirely missing during fitting are dropped.
    """

    scaler: Scaler
    modes: dict[str, str]
    vocabulary: Vocabulary

    @classmethod
    def fit(
        cls, df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
    ) -> Self:
        """Fit a preprocessor on all rows."""
        scaler, counts = run_concurrently(
            df.sparkSession,
            lambda: Scaler.fit(_build_numeric_matrix(df, numeric_cols)),
            lambda: collect_bounded(
                count_categories(df, categorical_cols), MAX_CATEGORIES, "categories"
            ),
        )
        return cls._from_counts(scaler, categorical_cols, counts)

    @classmethod
    def fit_outside_folds(
        cls,
        df: DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str],
        fold_col: str,
        n_folds: int,
    ) -> list[Self]:
        """Fit one preprocessor per fold on all other folds, sharing one pass across folds."""
        scalers, counts = run_concurrently(
            df.sparkSession,
            lambda: Scaler.fit_outside_folds(
                _build_numeric_matrix(df, numeric_cols, [fold_col]), fold_col, n_folds
            ),
            lambda: collect_bounded(
                count_categories(df, categorical_cols, [fold_col]),
                n_folds * MAX_CATEGORIES,
                "categories",
            ),
        )
        return [
            cls._from_counts(
                scaler, categorical_cols, (row for row in counts if row[fold_col] != k)
            )
            for k, scaler in enumerate(scalers)
        ]

    @property
    def names(self) -> list[str]:
        """The output feature names, in order."""
        return [*self.scaler.kept, *indicator_names(self.vocabulary)]

    def transform(self, df: DataFrame, passthrough: Sequence[str]) -> FeatureMatrix:
        """Return the preprocessed features and the ``passthrough`` columns in a single projection."""
        one_hot_expr = f"{indicators(self.vocabulary)} AS _indicators"
        imputed_df = df.fillna(self.modes) if self.modes else df
        scaled = self.scaler.transform(
            _build_numeric_matrix(
                imputed_df, self.scaler.kept, [*passthrough, one_hot_expr]
            )
        )
        return FeatureMatrix(
            scaled.rows.selectExpr(
                *passthrough, f"{FEATURES} || _indicators AS {FEATURES}"
            ),
            self.names,
        )

    def to_document(self) -> dict:
        """Return the fitted state as a JSON-serialisable dict."""
        return {
            "scaler": self.scaler.to_document(),
            "modes": self.modes,
            "vocabulary": self.vocabulary,
        }

    @classmethod
    def from_document(cls, document: dict) -> Self:
        """Load a preprocessor from the output of ``to_document``."""
        return cls(
            Scaler.from_document(document["scaler"]),
            document["modes"],
            document["vocabulary"],
        )

    @classmethod
    def _from_counts(
        cls, scaler: Scaler, categorical_cols: Sequence[str], counts: Iterable[Row]
    ) -> Self:
        counters: dict[str, Counter] = {
            column: Counter() for column in categorical_cols
        }
        for row in counts:
            counters[categorical_cols[row.slot]][row.value] += row.n
        vocabulary = {
            column: sorted(counter) for column, counter in counters.items() if counter
        }
        modes = {
            column: max(values, key=counters[column].get)
            for column, values in vocabulary.items()
        }
        return cls(scaler, modes, vocabulary)


def _build_numeric_matrix(
    df: DataFrame, numeric_cols: Sequence[str], passthrough: Sequence[str] = ()
) -> FeatureMatrix:
    return FeatureMatrix.of(
        df, {column: sql.name(column) for column in numeric_cols}, passthrough
    )
