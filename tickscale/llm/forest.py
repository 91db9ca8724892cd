"""Random forest trained with Spark ML and scored with NumPy inside executor tasks."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from tickscale.folders import Folder
from tickscale.scratch import new_scratch_path


@dataclass(frozen=True)
class Forest:
    """Random forest stored as flat node arrays. A leaf's left and right indices point to itself."""

    roots: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    left: np.ndarray
    right: np.ndarray
    positive_shares: np.ndarray

    @classmethod
    def fit(
        cls, train_df: DataFrame, num_trees: int, max_depth: int, seed: int
    ) -> "Forest":
        """Train on a `features` array column and a 0/1 `label`. Both classes must be present."""
        spark = train_df.sparkSession
        classifier = RandomForestClassifier(
            numTrees=num_trees, maxDepth=max_depth, seed=seed
        )
        model = classifier.fit(
            train_df.withColumn("features", array_to_vector("features"))
        )
        model_dir = Folder(spark, new_scratch_path(spark, "forest"))
        model.save(model_dir.path)
        nodes_df = spark.read.parquet(f"{model_dir.path}/data").selectExpr(
            "treeID",
            "nodeData.id",
            "greatest(nodeData.split.featureIndex, 0)",
            "coalesce(get(nodeData.split.leftCategoriesOrThreshold, 0), 0)",
            "greatest(nodeData.leftChild - nodeData.id, 0)",
            "greatest(nodeData.rightChild - nodeData.id, 0)",
            "nodeData.impurityStats[1] / (nodeData.impurityStats[0] + nodeData.impurityStats[1])",
        )
        nodes = sorted(nodes_df.collect())
        model_dir.remove()
        _, ids, features, thresholds, left, right, positive_rates = map(
            np.array, zip(*nodes)
        )
        indices = np.arange(len(ids))
        return cls(
            indices[ids == 0],
            features,
            thresholds,
            indices + left,
            indices + right,
            positive_rates,
        )

    def probabilities(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return each row's probability of label 1, averaged over the leaf it reaches in each tree."""
        nodes = np.tile(self.roots, (len(feature_matrix), 1))
        while (self.left[nodes] != nodes).any():
            values = np.take_along_axis(feature_matrix, self.features[nodes], axis=1)
            nodes = np.where(
                values <= self.thresholds[nodes], self.left[nodes], self.right[nodes]
            )
        return self.positive_shares[nodes].mean(axis=1)
