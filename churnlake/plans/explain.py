"""Which features raise or lower the churn risk that a saved forest gives.

A split on a row's way through a tree moves it from a node with one churn share
to a node with another; the difference is credited to the feature that was
split on.  Together with the share at the root the credits give the forest's
probability exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake import spec
from churnlake.functions import vectors as vec
from churnlake.plans.model import ChurnModel, classifier_data

EXPLANATION = "customer_id string, churn_probability double, base_probability double, contributions array<double>, reasons array<string>"


@dataclass
class ForestNodes:
    """The nodes of all trees as arrays; a leaf has no feature (-1)."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    churn_share: np.ndarray

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> ForestNodes:
        """The forest of the model saved at ``path``.  It fits on the driver, where Spark ML loads it as well."""
        node = F.col("nodeData")
        rows = spark.read.parquet(classifier_data(path)).select(
            F.col("treeID").alias("tree"), node["id"].alias("id"), node["leftChild"].alias("left"), node["rightChild"].alias("right"),
            node["split"]["featureIndex"].alias("feature"), F.get(node["split"]["leftCategoriesOrThreshold"], F.lit(0)).alias("threshold"),
            (node["impurityStats"][1] / (node["impurityStats"][0] + node["impurityStats"][1])).alias("share"),
        ).toPandas().sort_values(["tree", "id"], ignore_index=True)
        tree, ids = rows.tree.to_numpy(), rows.id.to_numpy()
        roots = np.flatnonzero(np.diff(tree, prepend=-1))  # node ids count from 0 in every tree
        start = roots[np.searchsorted(tree[roots], tree)]
        if not np.array_equal(start + ids, np.arange(len(rows))):
            raise ValueError(f"{path}: the forest's node numbers have gaps")
        inner = rows.feature.to_numpy() >= 0
        children = [np.where(inner, start + rows[side].to_numpy(), 0) for side in ("left", "right")]
        return cls(roots, np.where(inner, rows.feature, -1), rows.threshold.fillna(0.0).to_numpy(), *children, rows.share.to_numpy())

    def explain(self, x: np.ndarray) -> tuple[float, np.ndarray]:
        """The mean share at the roots, and the mean credit of every feature for every row of ``x``."""
        credits, rows = np.zeros(x.shape), np.arange(len(x))
        for root in self.roots:
            going, at = rows, np.full(len(x), root)
            while len(going := going[self.feature[at[going]] >= 0]):
                node = at[going]
                feature = self.feature[node]
                entered = np.where(x[going, feature] <= self.threshold[node], self.left[node], self.right[node])
                credits[going, feature] += self.churn_share[entered] - self.churn_share[node]
                at[going] = entered
        return float(self.churn_share[self.roots].mean()), credits / len(self.roots)


def explain_customers(customers: DataFrame, model: ChurnModel, nodes: ForestNodes) -> DataFrame:
    """Probability, base and contribution of every feature for the rows of ``customers``.

    ``contributions`` follow the model's feature order; ``reasons`` names the
    features that raise the risk, the strongest first, ties in feature order.
    """
    names = np.array(model.state.feature_columns())
    shared = customers.sparkSession.sparkContext.broadcast(nodes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array(batch.column("features").to_pylist(), float).reshape(-1, len(names))
            base, credits = shared.value.explain(x)
            order = np.argsort(-credits, axis=1, kind="stable")
            reasons = [names[o[: (c > 0).sum()]].tolist() for o, c in zip(order, credits)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(spec.CUSTOMER_ID), pa.array(base + credits.sum(axis=1)), pa.array(np.full(len(x), base)),
                 pa.array(credits.tolist(), pa.list_(pa.float64())), pa.array(reasons, pa.list_(pa.string()))],
                names=[field.split()[0] for field in EXPLANATION.split(", ")],
            )

    features = model.state.transform(customers, before=[spec.CUSTOMER_ID])
    return features.select(spec.CUSTOMER_ID, vec.pack(names.tolist()).alias("features")).mapInArrow(run, EXPLANATION)
