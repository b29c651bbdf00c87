"""Logistic regression over categorical features, with Spark's MLlib."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronoloom.functions import ColumnOrName, column
from chronoloom.scratch import materialize

_NUM_HASHED_FEATURES = 1 << 15

# Partition sums are combined in nondeterministic order; rounding hides the resulting floating-point noise.
_DECIMALS = 6


@dataclass(frozen=True)
class Classifier:
    """Binary classifier over low-cardinality features. Null is its own category; unseen categories have no effect."""

    features: Mapping[str, ColumnOrName]
    base_rate: float
    model: LogisticRegressionModel | None

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        features: Mapping[str, ColumnOrName],
        label_col: str,
        shrinkage: float = 1.0,
        copies: str | None = None,
    ) -> "Classifier":
        """Train the classifier. Identical examples become one weighted row, so iteration cost does not grow with the data.

        `shrinkage` is the regularization strength, which pulls the coefficients of rare categories towards zero.
        Unless both classes are present, no model is trained and the classifier predicts the smoothed base rate.
        `copies` optionally names a weight column with the number of examples each row represents.
        """
        label = F.col(label_col).cast("double").alias("label")
        weight = F.sum(copies) if copies else F.count("*")
        weighted_df = materialize(
            train_df.groupBy(*_features_to_strings(features), label).agg(
                weight.alias("weight")
            )
        )
        total_weight, positive_weight = (
            value or 0
            for value in weighted_df.agg(
                F.sum("weight"), F.sum(F.expr("weight * label"))
            ).first()
        )
        model = None
        if 0 < positive_weight < total_weight:
            reg_param = shrinkage / total_weight
            estimator = LogisticRegression(
                weightCol="weight", regParam=reg_param, standardization=False, tol=1e-5
            )
            model = estimator.fit(
                _build_feature_hasher(features).transform(weighted_df)
            )
        return cls(features, (positive_weight + 1) / (total_weight + 2), model)

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted probability as `output_col`."""
        if self.model is None:
            return df.withColumn(output_col, F.lit(self.base_rate))
        predictions_df = self.model.transform(
            _build_feature_hasher(self.features).transform(
                df.select("*", *_features_to_strings(self.features))
            )
        )
        return predictions_df.select(
            *df.columns,
            F.round(vector_to_array(F.col("probability"))[1], _DECIMALS).alias(
                output_col
            ),
        )


def cross_features(*features: ColumnOrName) -> Column:
    """Return a feature cross with one category per combination of values, to model feature interactions."""
    return F.struct(*features).cast("string")


def log_bucket(count: ColumnOrName) -> Column:
    """Bucket a count on a log2 scale: 0, 1-2, 3-6, 7-14 and so on."""
    return F.floor(F.log2(column(count) + 1))


def _features_to_strings(features: Mapping[str, ColumnOrName]) -> list[Column]:
    return [
        cross_features(feature).alias(f"_feature_{name}")
        for name, feature in features.items()
    ]


def _build_feature_hasher(features: Mapping[str, ColumnOrName]) -> FeatureHasher:
    input_cols = [f"_feature_{name}" for name in features]
    return FeatureHasher(
        numFeatures=_NUM_HASHED_FEATURES, inputCols=input_cols, outputCol="features"
    )
