"""A persistable bag-of-words text classifier, trained and applied with Spark ML."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    NaiveBayes,
    NaiveBayesModel,
)
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from refundry.functions.sql import literal
from refundry.operators.frames import with_columns, aggregate
from refundry.sources import files
from refundry.sources.scratch import materialise

HASH_BUCKETS = 2**15

# A model has one weight per label and hash bucket, regardless of training set size, and is sent to every task.
_MAX_WEIGHTS = 2**27
_MODEL_TYPES = {
    model.__name__: model for model in (NaiveBayesModel, LogisticRegressionModel)
}


def _vectorise(df: DataFrame, num_buckets: int) -> DataFrame:
    return HashingTF(
        inputCol="terms", outputCol="features", numFeatures=num_buckets, binary=True
    ).transform(df)


def _label_array(labels: Sequence[str]) -> str:
    return f"CAST(array({', '.join(map(literal, labels))}) AS ARRAY<STRING>)"


@dataclass(frozen=True)
class TextModel:
    """The training labels and the fitted classifier, which is ``None`` if there were fewer than two labels."""

    labels: Sequence[str]
    fitted: NaiveBayesModel | LogisticRegressionModel | None

    @classmethod
    def train(
        cls,
        training_df: DataFrame,
        estimator: NaiveBayes | LogisticRegression,
        num_buckets: int = HASH_BUCKETS,
    ) -> TextModel:
        """Train a classifier for the string ``label`` on the ``terms`` array, hashed into a fixed number of buckets.

        Duplicate examples are merged into one weighted row. Raises ``ValueError`` if the model would exceed 1 GB.
        """
        weighted = materialise(
            aggregate(training_df, ["terms", "label"], weight="double(count(*))")
        )
        labels = sorted(
            row.label
            for row in weighted.select("label")
            .distinct()
            .take(_MAX_WEIGHTS // num_buckets + 1)
        )
        if len(labels) * num_buckets > _MAX_WEIGHTS:
            raise ValueError(
                f"{len(labels)} or more labels are too many for {num_buckets} buckets; ask for fewer"
            )
        if len(labels) < 2:
            return cls(labels, None)
        indexed = with_columns(
            weighted, label=f"double(array_position({_label_array(labels)}, label) - 1)"
        )
        return cls(
            labels,
            estimator.copy()
            .setWeightCol("weight")
            .fit(_vectorise(indexed, num_buckets)),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a directory, overwriting any existing model."""
        if self.fitted is not None:
            self.fitted.write().overwrite().save(f"{path}/fitted")
        model_type = None if self.fitted is None else type(self.fitted).__name__
        files.write_text(
            spark,
            f"{path}/model.json",
            json.dumps({"labels": list(self.labels), "kind": model_type}),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TextModel:
        """Load a model written by ``save``."""
        metadata = json.loads(files.read_text(spark, f"{path}/model.json"))
        return cls(
            metadata["labels"],
            metadata["kind"] and _MODEL_TYPES[metadata["kind"]].load(f"{path}/fitted"),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace ``terms`` with the ``predicted`` label, its ``confidence`` and a label-to-probability map, ``chances``.

        A model trained on an empty dataset predicts null.
        """
        passthrough_cols = [name for name in df.columns if name != "terms"]
        labels = _label_array(self.labels)
        if self.fitted is None:
            scored = with_columns(df, _chances=f"array_repeat(1D, {len(self.labels)})")
        else:
            vectors = _vectorise(df, self.fitted.numFeatures)
            scored = self.fitted.transform(vectors).withColumn(
                "_chances", vector_to_array("probability")
            )
        return scored.selectExpr(
            *passthrough_cols,
            f"get({labels}, int(array_position(_chances, array_max(_chances))) - 1) AS predicted",
            "array_max(_chances) AS confidence",
            f"map_from_arrays({labels}, _chances) AS chances",
        )
