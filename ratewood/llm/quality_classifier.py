"""Score document quality from a small labelled set by co-training (Blum and Mitchell, 1998).

One logistic regression uses text features and another uses page metadata. In each round both score
all unlabelled documents on the cluster, and each one's most confident predictions become
pseudo-labels for the other. Both are calibrated on held-out labelled documents, and the final score
multiplies their likelihood ratios.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewood.llm.documents import get_column_ddl, deterministic_uniform
from ratewood.llm.labels import with_labels
from ratewood.llm.quality_views import VIEWS, build_document_views, build_view_matrix
from ratewood.workspace import stage

_CALIBRATION_SHARE = 0.3
_PSEUDO_LABEL_WEIGHT = 0.5
_L2_PENALTIES = {"content": 0.01, "metadata": 1.0}
_CALIBRATION_PENALTY = 0.01
_MAX_NEWTON_STEPS = 30


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


@dataclass(frozen=True)
class ViewClassifier:
    """A calibrated linear classifier for one feature view. The last coefficient is the intercept."""

    view: str
    coefficients: np.ndarray
    n_pseudo_labels: int

    def logits(self, rows: pa.RecordBatch | pa.Table) -> np.ndarray:
        # Sum each row separately so that scores do not depend on how rows are batched.
        terms = build_view_matrix(rows, self.view) * self.coefficients[:-1]
        return terms.sum(axis=1) + self.coefficients[-1]


@dataclass(frozen=True)
class QualityModel:
    """The classifiers for both views, and the prior log odds that a document is good."""

    classifiers: tuple[ViewClassifier, ...]
    prior: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Score documents, returning the same columns as `co_train`."""
        return self.score_views(build_document_views(docs))

    def score_views(self, views: DataFrame) -> DataFrame:
        rows = views.select("doc.doc_id", *VIEWS)
        scores_ddl = ", ".join(f"{view}_score double" for view in VIEWS)
        scored = rows.mapInArrow(
            self._score, f"{get_column_ddl(rows, 'doc_id')}, {scores_ddl}, score double"
        )
        return scored.withColumn("kept", F.col("score") >= 0.5)

    def _score(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = {
                f"{classifier.view}_score": classifier.logits(batch)
                for classifier in self.classifiers
            }
            # Both calibrated logits include the prior, so subtract it to avoid double counting.
            logits["score"] = sum(logits.values()) - self.prior
            scores = {name: _sigmoid(values) for name, values in logits.items()}
            yield pa.record_batch({"doc_id": batch["doc_id"], **scores})


def co_train(
    docs: DataFrame,
    labels: DataFrame,
    n_rounds: int = 3,
    labels_per_round: int = 300,
    min_confidence: float = 0.9,
    max_labelled: int = 8000,
    seed: int = 0,
) -> tuple[QualityModel, DataFrame]:
    """Fit a quality model by co-training, and score all documents.

    Reads ``doc_id``, ``text``, ``source``, ``lang`` and ``n_chars``, and ignores other columns.
    Null text is treated as empty, and null metadata as a distinct value. Duplicate rows get equal
    scores. With no labels every score is 0.5, and a score of exactly 0.5 is kept.

    Args:
        labels: ``doc_id`` and ``quality``, which is 1 for good and 0 for bad documents.
        labels_per_round: How much each view's pseudo-label quota grows per round. Pseudo-labels
            follow the class balance, and are reselected every round so early errors can drop out.
        min_confidence: The minimum calibrated probability for a pseudo-label.
        max_labelled: The maximum size of the random labelled sample used to fit the classifiers.

    Returns:
        The model, and a DataFrame with each row's ``doc_id``, its probability of being good per
        view (``content_score``, ``metadata_score``) and combined (``score``), and ``kept``.
    """
    views = stage(with_labels(build_document_views(docs), labels, "left"))
    sample = _sample_labelled(views, max_labelled, seed)
    calibration = sample.filter(sample["calibrates"])
    training = sample.filter(pc.invert(sample["calibrates"]))
    positive_rate = (sample["good"].to_numpy().sum() + 1) / (len(sample) + 2)
    prior = math.log(positive_rate / (1 - positive_rate))

    fit = partial(_fit_view, labelled=training, calibration=calibration, prior=prior)
    classifiers = [fit(view, taught=training[:0]) for view in VIEWS]
    for round_no in range(1, n_rounds + 1):
        total_quota = round_no * labels_per_round
        quotas = math.ceil(total_quota * (1 - positive_rate)), math.ceil(
            total_quota * positive_rate
        )
        pseudo_labels = _select_pseudo_labels(
            views.filter("good IS NULL"), classifiers, quotas, min_confidence
        )
        classifiers = [
            fit(view, pseudo_labels.filter(pc.field("teacher") != view))
            for view in VIEWS
        ]
    model = QualityModel(tuple(classifiers), prior)
    return model, model.score_views(views)


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    penalty: float,
    prior: float,
) -> np.ndarray:
    """Fit an L2-regularised logistic regression by Newton's method.

    The last coefficient is the intercept, which is shrunk towards ``prior``.
    """
    design = np.c_[features, np.ones(len(features))]
    coefficients = np.zeros(design.shape[1])

    def loss(params: np.ndarray) -> float:
        logits = design @ params + prior
        log_losses = np.logaddexp(0, logits) - targets * logits
        return weights @ log_losses + penalty / 2 * params @ params

    for _ in range(_MAX_NEWTON_STEPS):
        probs = _sigmoid(design @ coefficients + prior)
        gradient = design.T @ (weights * (probs - targets)) + penalty * coefficients
        scaled = design * np.sqrt(weights * probs * (1 - probs))[:, None]
        step = np.linalg.solve(
            scaled.T @ scaled + penalty * np.eye(len(coefficients)), gradient
        )
        if gradient @ step < 1e-6:
            break
        while loss(coefficients - step) > loss(coefficients):
            step /= 2
        coefficients -= step
    coefficients[-1] += prior
    return coefficients


def _sample_labelled(views: DataFrame, max_labelled: int, seed: int) -> pa.Table:
    labelled = views.filter("good IS NOT NULL").withColumn(
        "draw", deterministic_uniform(F.lit(seed), "doc")
    )
    # Downsample before the limit so that each task does not send a full-size sample.
    downsampled = labelled.filter(
        F.col("draw") < 2 * max_labelled / max(labelled.count(), 1)
    )
    sample = downsampled.orderBy("draw").limit(max_labelled)
    return sample.withColumn(
        "calibrates", deterministic_uniform("doc.text_hash") < _CALIBRATION_SHARE
    ).toArrow()


def _fit_view(
    view: str, taught: pa.Table, labelled: pa.Table, calibration: pa.Table, prior: float
) -> ViewClassifier:
    """Fit on true labels and the other view's pseudo-labels (``taught``), then apply Platt scaling."""
    features = np.vstack(
        [build_view_matrix(labelled, view), build_view_matrix(taught, view)]
    )
    targets = np.r_[labelled["good"].to_numpy(), taught["good"].to_numpy()]
    weights = np.repeat([1.0, _PSEUDO_LABEL_WEIGHT], [len(labelled), len(taught)])
    raw_coefs = fit_logistic(features, targets, weights, _L2_PENALTIES[view], prior)

    is_good = calibration["good"].to_numpy()
    if is_good.all() or not is_good.any():
        return ViewClassifier(view, raw_coefs, len(taught))
    logits = ViewClassifier(view, raw_coefs, len(taught)).logits(calibration)[:, None]
    smoothed_targets = np.where(
        is_good, 1 - 1 / (is_good.sum() + 2), 1 / ((~is_good).sum() + 2)
    )
    slope, intercept = fit_logistic(
        logits, smoothed_targets, np.ones(len(is_good)), _CALIBRATION_PENALTY, prior
    )
    return ViewClassifier(
        view,
        np.r_[slope * raw_coefs[:-1], slope * raw_coefs[-1] + intercept],
        len(taught),
    )


def _select_pseudo_labels(
    unlabelled: DataFrame,
    teachers: list[ViewClassifier],
    quotas: tuple[int, int],
    min_confidence: float,
) -> pa.Table:
    """Select each ``teacher``'s most confident bad and good predictions, up to a quota per class.

    For a quota of k, documents are hashed into k buckets (``lot``) and the most confident one in
    each is selected. This is a plain aggregation, and gives more diverse examples than a top k.
    """
    rows = unlabelled.select(F.xxhash64("doc").alias("draw"), *VIEWS)
    group_keys = "teacher", "good", "lot"
    schema = f"{get_column_ddl(rows, '*')}, teacher string, good boolean, lot long, margin double"
    select_candidates = partial(
        _select_top_per_bucket,
        teachers=teachers,
        quotas=quotas,
        min_confidence=min_confidence,
    )
    most_confident = F.max(F.struct("margin", "draw", *VIEWS)).alias("surest")
    selected = (
        rows.mapInArrow(select_candidates, schema)
        .groupBy(*group_keys)
        .agg(most_confident)
        .select(*group_keys, "surest.*")
    )
    return selected.toArrow().sort_by([(name, "ascending") for name in group_keys])


def _select_top_per_bucket(
    batches: Iterable[pa.RecordBatch],
    teachers: list[ViewClassifier],
    quotas: tuple[int, int],
    min_confidence: float,
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each batch to its most confident row per teacher, class and bucket."""
    for batch in batches:
        hashes = batch["draw"].to_numpy()
        for teacher in teachers:
            logits = teacher.logits(batch)
            for is_good, margins in (False, -logits), (True, logits):
                buckets = hashes % quotas[is_good]
                by_confidence = np.lexsort((hashes, margins))[::-1]
                indices = by_confidence[
                    np.unique(buckets[by_confidence], return_index=True)[1]
                ]
                indices = indices[_sigmoid(margins[indices]) >= min_confidence]
                yield (
                    batch.take(indices)
                    .append_column("teacher", pa.repeat(teacher.view, len(indices)))
                    .append_column("good", pa.repeat(is_good, len(indices)))
                    .append_column("lot", pa.array(buckets[indices]))
                    .append_column("margin", pa.array(margins[indices]))
                )
