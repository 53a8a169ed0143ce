"""Encode numeric, categorical, array and text columns as one feature vector with the same layout across splits."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkathlon.operators.scaling import Standardiser
from sparkathlon.operators.tfidf import MAX_TERMS, build_count_vectorizer, top_terms
from sparkathlon.runtime import run_concurrently

FEATURES_COL = "features"
MISSING_CATEGORY = "NOINFO"
# Maximum number of tokens with a dedicated feature index, for estimators that use sparse and dense vectors respectively.
MAX_SPARSE_FEATURES = 2**16
MAX_DENSE_FEATURES = 2**8


def category_tokens(categorical_cols: Sequence[str]) -> Column:
    """Build an array with one 'name=value' token per categorical column. Nulls are treated as a separate category."""
    values = {
        name: F.coalesce(F.col(name).cast("string"), F.lit(MISSING_CATEGORY))
        for name in categorical_cols
    }
    return F.array(
        *(F.concat(F.lit(f"{name}="), value) for name, value in values.items())
    ).cast("array<string>")


def list_tokens(name: str, array_col: Column) -> Column:
    """Map each array element to a 'name=element' token."""
    return F.transform(array_col, lambda element: F.concat(F.lit(f"{name}="), element))


def to_feature_vector(
    values: Column, size: int, output_col: str = FEATURES_COL
) -> Column:
    """Convert an array of ``size`` doubles to an MLlib vector. The size metadata saves MLlib a job to infer it."""
    return array_to_vector(values).alias(
        output_col, metadata={"ml_attr": {"num_attrs": size}}
    )


@dataclass(frozen=True)
class MultiHotEncoder:
    """Multi-hot encodes tokens as a sparse vector of bounded size that covers every token in the training set.

    The most frequent tokens get dedicated indices. If the vocabulary exceeds ``max_features``, each column's tokens
    are also hashed into ``max_features`` buckets, so rare tokens are not dropped.
    """

    tokens: Column
    counter: CountVectorizerModel

    @staticmethod
    def fit(
        train_df: DataFrame, tokens: Column, max_features: int = MAX_SPARSE_FEATURES
    ) -> MultiHotEncoder:
        def hash_token(token: Column) -> Column:
            return F.format_string(
                "%s#%d",
                F.regexp_extract(token, "^[^=]*=", 0),
                F.pmod(F.xxhash64(token), max_features),
            )

        vocabulary = top_terms(train_df, F.array_distinct(tokens), max_features + 1)
        if len(vocabulary) > max_features:
            hashed = F.transform(tokens, hash_token)
            vocabulary = vocabulary[:max_features] + top_terms(
                train_df, hashed, MAX_TERMS
            )
            tokens = F.concat(tokens, hashed)
            if len(vocabulary) > MAX_TERMS:
                raise ValueError(
                    f"these columns need more than {MAX_TERMS} places; give each fewer"
                )
        return MultiHotEncoder(
            tokens,
            build_count_vectorizer(vocabulary, "_tokens", "_flags").setBinary(True),
        )

    def encode(self, df: DataFrame, output_col: str = FEATURES_COL) -> DataFrame:
        """Add the multi-hot encoding as an MLlib vector column."""
        encoded = self.counter.transform(df.withColumn("_tokens", self.tokens))
        return encoded.drop("_tokens").withColumnRenamed("_flags", output_col)


@dataclass(frozen=True)
class FeatureEncoder:
    """Concatenates standardised numeric features with the output of a :class:`MultiHotEncoder`.

    Missing numeric values are imputed with the mean and unseen tokens have no dedicated index, so every row can be
    encoded.
    """

    numbers: Standardiser
    indicators: MultiHotEncoder | None = None

    @staticmethod
    def fit(
        train_df: DataFrame,
        numeric_cols: Sequence[str],
        tokens: Column | None = None,
        max_features: int = MAX_SPARSE_FEATURES,
    ) -> FeatureEncoder:
        if tokens is None:
            return FeatureEncoder(Standardiser.fit(train_df, numeric_cols))
        fit_fns = (
            lambda: Standardiser.fit(train_df, numeric_cols),
            lambda: MultiHotEncoder.fit(train_df, tokens, max_features),
        )
        return FeatureEncoder(*run_concurrently(train_df.sparkSession, *fit_fns))

    def sources(self) -> list[str]:
        """Return the name of the source column for each index of the feature vector."""
        vocabulary = self.indicators.counter.vocabulary if self.indicators else []
        return [*self.numbers.stats, *(token.partition("=")[0] for token in vocabulary)]

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` column."""
        size = len(self.numbers.stats)
        if self.indicators is None:
            return df.select("*", to_feature_vector(self.numbers.vector(), size))
        encoded = self.indicators.encode(
            df.select("*", to_feature_vector(self.numbers.vector(), size, "_numbers")),
            "_flags",
        )
        assembler = VectorAssembler(
            inputCols=["_numbers", "_flags"], outputCol=FEATURES_COL
        )
        return assembler.transform(encoded).select(*df.columns, FEATURES_COL)
