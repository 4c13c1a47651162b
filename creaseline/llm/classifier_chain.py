"""Classifier chains of sparse logistic models (Read et al., "Classifier Chains", 2011).

Each model's features are a text's terms and the probabilities from earlier models in the chain. It
is trained on their out-of-fold probabilities, which are as uncertain as those at inference time.
"""

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

import numpy as np

L1_PENALTY = 0.01
L2_PENALTY = 0.01

_TOLERANCE = 0.01
_MAX_STEP = 1.0

# Fitting raises an error if it has not converged after this many sweeps.
_HOPELESS_SWEEPS = 100_000

# Inverted index from each term to the sample rows that contain it.
Postings = Mapping[bytes, np.ndarray]


@dataclass(frozen=True)
class CategoryModel:
    """Logistic regression model for one category."""

    intercept: float
    earlier_weights: tuple[float, ...]
    term_weights: Mapping[bytes, float]

    @property
    def is_trained(self) -> bool:
        """False if the category had no positive example. All its probabilities are then 0."""
        return self.intercept > -np.inf

    def probabilities(self, postings: Postings, earlier: np.ndarray) -> np.ndarray:
        """Predict a probability per row of `earlier`, which has one column per earlier model."""
        margins = self.intercept + (earlier * self.earlier_weights).sum(axis=1)
        for term, weight in self.term_weights.items():
            if term in postings:
                margins[postings[term]] += weight
        return _sigmoid(margins)


def to_postings(texts: Sequence[Collection[bytes]]) -> Postings:
    """Build an inverted index from each row's distinct terms."""
    rows_by_term = defaultdict(list)
    for row, terms in enumerate(texts):
        for term in terms:
            rows_by_term[term].append(row)
    return {term: np.array(rows) for term, rows in rows_by_term.items()}


def predict_chain(
    models: Sequence[CategoryModel], texts: Sequence[Collection[bytes]]
) -> np.ndarray:
    """Return a probability matrix with one row per text and one column per model."""
    postings = to_postings(texts)
    probabilities = np.empty((len(texts), len(models)))
    for i, model in enumerate(models):
        probabilities[:, i] = model.probabilities(postings, probabilities[:, :i])
    return probabilities


def fit_chain(
    postings: Postings,
    labels: np.ndarray,
    folds: np.ndarray,
    candidates: Mapping[tuple[int, int | None], Sequence[bytes]],
) -> tuple[list[CategoryModel], np.ndarray]:
    """Fit one model per column of `labels`, returning the models and out-of-fold probabilities.

    A label is 1, 0 or NaN for unknown. `candidates[category, fold]` lists the terms selected with
    that fold held out; fold None lists those selected on all rows.
    """
    models, out_of_fold = [], np.empty(labels.shape)
    for category, truth in enumerate(labels.T):
        earlier = out_of_fold[:, :category]
        for fold in np.unique(folds).tolist():
            terms = candidates.get((category, fold), ())
            held_out = folds == fold
            model = _fit_link(
                postings, terms, earlier, np.where(held_out, np.nan, truth)
            )
            out_of_fold[held_out, category] = model.probabilities(postings, earlier)[
                held_out
            ]
        models.append(
            _fit_link(postings, candidates.get((category, None), ()), earlier, truth)
        )
    return models, out_of_fold


def _fit_link(
    postings: Postings, terms: Sequence[bytes], earlier: np.ndarray, truth: np.ndarray
) -> CategoryModel:
    """Fit an elastic-net logistic regression on the labelled rows by coordinate descent.

    Weights are non-negative, so no amount of benign text can mask a toxic passage.
    """
    has_label = ~np.isnan(truth)
    train_rows = np.flatnonzero(has_label)
    n_positive = np.nansum(truth)
    if not n_positive:
        return CategoryModel(-np.inf, (0.0,) * earlier.shape[1], {})
    features = [(train_rows, column[train_rows]) for column in earlier.T]
    features += [(postings[term][has_label[postings[term]]], None) for term in terms]
    intercept = np.log((n_positive + 0.5) / (len(train_rows) - n_positive + 0.5))
    weights = np.zeros(len(features))
    margins = np.full(len(truth), intercept)
    errors = _sigmoid(margins) - truth

    def take_step(
        rows: np.ndarray, values: np.ndarray | None, penalty: float, min_step: float
    ) -> float:
        """Take a Newton step of at least `min_step` on one weight. `values=None` means all ones."""
        row_errors = errors[rows]
        gradient = penalty + (
            row_errors.sum() if values is None else (row_errors * values).sum()
        )
        if gradient >= 0 and min_step == 0:
            return 0.0
        variance = np.abs(row_errors) - row_errors * row_errors
        hessian = L2_PENALTY + (
            variance.sum() if values is None else (variance * values**2).sum()
        )
        step = min(_MAX_STEP, max(-_MAX_STEP, min_step, -gradient / hessian))
        margins[rows] = new_margins = margins[rows] + (
            step if values is None else step * values
        )
        errors[rows] = _sigmoid(new_margins) - truth[rows]
        return step

    # Active-set strategy: sweep the non-zero weights until they converge, then check all weights.
    converged = True
    for _ in range(_HOPELESS_SWEEPS):
        prev_weights = weights.copy()
        is_full_sweep = converged
        for i in np.flatnonzero((prev_weights > 0) | is_full_sweep).tolist():
            weight = prev_weights.item(i)
            weights[i] += take_step(
                *features[i], L1_PENALTY + L2_PENALTY * weight, -weight
            )
        intercept_step = take_step(train_rows, None, 0.0, -np.inf)
        intercept += intercept_step
        converged = (
            np.abs(weights - prev_weights).max(initial=abs(intercept_step)) < _TOLERANCE
        )
        if converged and is_full_sweep:
            break
    else:
        raise ArithmeticError(f"A link of {len(terms)} terms did not converge.")
    earlier_weights, term_weights = np.split(weights, [earlier.shape[1]])
    nonzero_weights = {
        term: weight for term, weight in zip(terms, term_weights.tolist()) if weight
    }
    return CategoryModel(
        float(intercept), tuple(earlier_weights.tolist()), nonzero_weights
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
