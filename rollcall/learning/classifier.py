"""Distributed logistic regression over hashed string features."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    arrow_udf,
    col,
    lit,
    try_element_at,
    unwrap_udt,
)

from rollcall.functions.evaluation import evaluate_once
from rollcall.storage.workspace import materialize

DEFAULT_NUM_FEATURES = 1 << 15


@dataclass(frozen=True)
class Classifier:
    """Predicts a string ``label`` from ``traits``, an array of string features.

    No model is fitted with fewer than two labels; a single label is predicted with probability 1.
    """

    labels: list[str]
    hashing: HashingTF
    model: LogisticRegressionModel | None

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        penalty: float = 1.0,
        max_iter: int = 25,
        n_features: int = DEFAULT_NUM_FEATURES,
    ) -> Self:
        """Train on ``traits, label``. The L2 ``penalty`` is divided by the number of examples.

        Features are hashed into ``n_features`` buckets. More buckets reduce collisions, but every
        task sends a gradient of that size per label on each iteration.
        """
        examples = materialize(examples.select("traits", "label"))
        label_counts = dict(examples.groupBy("label").count().collect())
        labels = sorted(label_counts)
        n_examples = sum(label_counts.values())
        hashing = HashingTF(
            inputCol="traits", outputCol="features", numFeatures=n_features, binary=True
        )
        if len(labels) < 2:
            return cls(labels, hashing, None)
        regression = LogisticRegression(
            family="multinomial",
            regParam=penalty / n_examples,
            maxIter=max_iter,
            tol=1e-4,
            standardization=False,
        )
        label_index = array_position(lit(labels), col("label")) - 1
        model = regression.fit(
            hashing.transform(examples.withColumn("label", label_index))
        )
        return cls(labels, hashing, model)

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace ``traits`` with the predicted ``label`` and class probabilities (``chances``)."""
        # Compute the indices first so that the columns used to build the features can be pruned.
        indices = evaluate_once(unwrap_udt("features")["indices"]).alias("indices")
        hashed = self.hashing.transform(df).select(*df.columns, indices)
        probabilities = (
            array(lit(1.0))
            if self.model is None
            else _predict_probabilities(self.model, "indices")
        )
        scored = hashed.select(*df.columns, probabilities.alias("chances"))
        argmax_position = array_position("chances", array_max("chances")).cast("int")
        labels = lit(self.labels).cast("array<string>")
        return scored.withColumn("label", try_element_at(labels, argmax_position)).drop(
            "traits"
        )

    def chance_of(self, label: str) -> Column:
        """Return a label's probability from ``predict`` output, or 0 if unseen in training."""
        return (
            col("chances")[self.labels.index(label)]
            if label in self.labels
            else lit(0.0)
        )


def _predict_probabilities(model: LogisticRegressionModel, indices: str) -> Column:
    """Compute class probabilities from each row's active feature indices.

    When the weights are stored sparsely, the model's ``transform`` iterates over all of them for
    every row, which is much slower than looking up only the weights of the active features.
    """
    weights = model.coefficientMatrix.toArray().T
    intercepts = model.interceptVector.toArray()

    @arrow_udf("array<double>")
    def softmax(batch: pa.Array) -> pa.Array:
        logits = np.tile(intercepts, (len(batch), 1))
        np.add.at(logits, batch.value_parent_indices(), weights[batch.flatten()])
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        probabilities = exp_logits / exp_logits.sum(axis=1, keepdims=True)
        offsets = np.arange(0, probabilities.size + 1, len(intercepts), dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, probabilities.ravel())

    # Mark the UDF as nondeterministic to prevent the optimizer from inlining it into filters.
    return softmax.asNondeterministic()(indices)
