"""Binary classification with MLlib's logistic regression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from lakeshape.operators.columns import literal_table, other_columns
from lakeshape.storage import materialize

# Number of feature hashing buckets. Fixed so that the model's size doesn't grow with the data.
FEATURE_SLOTS = 1 << 14

# L2 penalty, relative to the loss of one example. Its effect shrinks as the training set grows.
REGULARIZATION_STRENGTH = 4.0


@dataclass(frozen=True)
class FeatureColumns:
    """A model's input columns. Null is its own category; numeric features should be roughly unit scale."""

    categories: Sequence[str]
    numbers: Sequence[str] = ()

    def vectorize(self, df: DataFrame) -> DataFrame:
        """Add the hashed feature vector ``_features``."""
        encoded = {
            f"_{name}": F.expr(f"coalesce('=' || string({name}), 'null')")
            for name in self.categories
        }
        hasher = FeatureHasher(
            numFeatures=FEATURE_SLOTS,
            inputCols=[*encoded, *self.numbers],
            outputCol="_features",
        )
        return hasher.transform(df.withColumns(encoded))


@dataclass(frozen=True)
class OutcomeModel:
    """A trained binary classifier. Categories not seen during training have no effect on a score."""

    inputs: FeatureColumns
    regression: LogisticRegressionModel

    @classmethod
    def train(
        cls, inputs: FeatureColumns, train_df: DataFrame, label: Column, path: str
    ) -> OutcomeModel:
        """Fit a model and save it, overwriting ``path``. It always predicts 0.5 unless both classes are present.

        Identical examples are first aggregated into one weighted row, so the training data is scanned only once
        and the optimizer iterates over its few distinct combinations.
        """
        observation = Observation()
        counts = train_df.groupBy(
            *inputs.categories, *inputs.numbers, label.cast("int").alias("_outcome")
        ).count()
        metrics = F.sum("count").alias("examples"), F.expr(
            "min(_outcome) < max(_outcome) AS both_outcomes"
        )
        weighted = materialize(counts.observe(observation, *metrics))
        if not observation.get["both_outcomes"]:
            placeholder_rows = [{"_outcome": value, "count": 1} for value in (0, 1)]
            balanced = literal_table(
                train_df.sparkSession, placeholder_rows, "_outcome int, count bigint"
            )
            weighted = weighted.limit(0).unionByName(balanced, allowMissingColumns=True)
        estimator = LogisticRegression(
            featuresCol="_features",
            labelCol="_outcome",
            weightCol="count",
            probabilityCol="_probabilities",
            regParam=REGULARIZATION_STRENGTH / (observation.get["examples"] or 1),
            standardization=False,
        )
        estimator.fit(inputs.vectorize(weighted)).write().overwrite().save(path)
        # Reload the model: a freshly fitted one references the session, which can't be serialized to the executors.
        return cls.load(inputs, path)

    @classmethod
    def load(cls, inputs: FeatureColumns, path: str) -> OutcomeModel:
        """Load the model that ``train`` saved at ``path``."""
        return cls(inputs, LogisticRegressionModel.load(path))

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the positive-class probability, rounded to six decimals as later digits vary with training row order."""
        scored = self.regression.transform(self.inputs.vectorize(df))
        probability = F.round(vector_to_array(F.col("_probabilities"))[1], 6)
        return scored.select(*other_columns(df, ()), probability.alias(output_col))
