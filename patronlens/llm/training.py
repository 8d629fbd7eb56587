"""Shared classifier training utilities: bounded sampling of labelled texts, and an optimizer."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, octet_length, pmod, xxhash64

from patronlens.llm.corpus import select_id_and_text
from patronlens.workspace import materialize

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_LBFGS_HISTORY_SIZE = 12
_MIN_STEP_SIZE = 1e-10
_TOLERANCE_SCHEDULE = (1e-2, 1e-4, 1e-8, 1e-13)


@dataclass(frozen=True)
class SampleBound:
    """Upper limits on the row count and total text bytes of a training sample."""

    rows: int = 5_000
    text_bytes: int = 32 * 2**20


def labelled_sample(
    documents: DataFrame, labels: DataFrame, bound: SampleBound, *, balanced: bool
) -> DataFrame:
    """Return a deterministic sample of `labels` within `bound`, with each document's full `text`.

    `labels` needs `doc_id` and `label` columns. Rows missing either are dropped, identical rows are
    deduplicated, and a document with conflicting labels counts once per label. A `balanced` sample
    gives every label the same quota. `weight` is the inverse of a row's sampling probability, and
    `key` is a pseudorandom sort key. Labels are sampled before the join, so only the sampled texts
    are shuffled.
    """
    labels = labels.dropna(subset=["doc_id", "label"])
    label_counts = labels.groupBy("label").count().limit(bound.rows + 1).toArrow()
    if len(label_counts) > bound.rows:
        raise ValueError(f"A sample of {bound.rows} rows cannot hold every label.")
    class_sizes = label_counts["count"].to_numpy()
    effective_sizes = (
        class_sizes * len(class_sizes)
        if balanced
        else np.full(len(class_sizes), class_sizes.sum())
    )
    weights = pa.table(
        {
            "label": label_counts["label"],
            "weight": np.fmax(effective_sizes / bound.rows, 1),
        }
    )

    spark = documents.sparkSession
    scaled_hash = (
        pmod(xxhash64(col("doc_id").cast("bigint")), 2**48) / 2**48 * col("weight")
    )
    weighted_labels = labels.join(broadcast(spark.createDataFrame(weights)), "label")
    sampled_labels = (
        weighted_labels.filter(scaled_hash < 1)
        .distinct()
        .orderBy(scaled_hash, "label")
        .limit(bound.rows)
    )
    texts = (
        select_id_and_text(documents)
        .join(broadcast(sampled_labels), "doc_id")
        .distinct()
    )
    sample = materialize(texts.withColumn("key", xxhash64(*texts.columns)))

    selected_keys = []
    remaining_bytes = bound.text_bytes
    for key, size in (
        sample.select("key", octet_length("text")).orderBy("key").take(bound.rows)
    ):
        if size <= remaining_bytes:
            selected_keys.append(key)
            remaining_bytes -= size
    keys = spark.createDataFrame(pa.table({"key": pa.array(selected_keys, pa.int64())}))
    return sample.join(broadcast(keys), "key", "left_semi")


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def minimize(
    objective: Objective, x0: np.ndarray, tolerance: float = 1e-6
) -> np.ndarray:
    """Minimize a smooth convex function with L-BFGS. `objective` returns its value and gradient.

    Stops once the relative improvement of a step is at most `tolerance`.
    """
    x, history = x0, deque(maxlen=_LBFGS_HISTORY_SIZE)
    value, gradient = objective(x)
    while True:
        direction = -_apply_inverse_hessian(gradient, history)
        step_size = 1.0
        while step_size > _MIN_STEP_SIZE:
            new_value, new_gradient = objective(x + step_size * direction)
            if new_value <= value + 1e-4 * step_size * (gradient @ direction):
                break
            step_size /= 2
        else:
            return x
        step = step_size * direction
        grad_diff = new_gradient - gradient
        if value - new_value <= tolerance * max(abs(value), 1):
            return x + step
        if step @ grad_diff > 0:
            history.append((step, grad_diff))
        x = x + step
        value = new_value
        gradient = new_gradient


def minimize_preconditioned(
    objective: Objective, hessian: Callable[[np.ndarray], np.ndarray], x0: np.ndarray
) -> np.ndarray:
    """Minimize an ill-conditioned function, on which plain `minimize` would stop too early.

    `hessian` returns a positive definite estimate of the Hessian at a point. The search runs in
    coordinates where that estimate is the identity, and recomputes this preconditioner as it
    converges.
    """
    x = x0
    for tolerance in _TOLERANCE_SCHEDULE:
        basis = np.linalg.inv(np.linalg.cholesky(hessian(x))).T
        step = minimize(
            _reparameterize(objective, x, basis), np.zeros_like(x), tolerance
        )
        x = x + basis @ step
    return x


def _reparameterize(
    objective: Objective, origin: np.ndarray, basis: np.ndarray
) -> Objective:
    def transformed_objective(coordinates: np.ndarray) -> tuple[float, np.ndarray]:
        value, gradient = objective(origin + basis @ coordinates)
        return value, gradient @ basis

    return transformed_objective


def _apply_inverse_hessian(vector: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return vector / max(np.linalg.norm(vector), 1)
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ vector / (step @ grad_diff))
        vector = vector - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    vector = vector * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        vector = vector + (alpha - grad_diff @ vector / (step @ grad_diff)) * step
    return vector
