"""Per-category toxicity scoring and filtering with a classifier chain.

Spark draws a bounded sample of the labelled documents and selects the terms associated with each
category. The chain is fitted on those terms only. Scoring is a single pass with no shuffle.
"""

import string
from collections import defaultdict
from collections.abc import Container, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import product, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.functions.basic import record
from creaseline.llm.categories import select_positive_terms, cluster_positive_rows
from creaseline.llm.classifier_chain import (
    CategoryModel,
    Postings,
    fit_chain,
    predict_chain,
)
from creaseline.llm.frames import Rows, doc_id, map_rows, utf8
from creaseline.models.array_sums import as_lists
from creaseline.runtime import SEED, stage

MAX_TRAIN_ROWS = 20_000
N_FOLDS = 5

# Number of toxicity subcategories to infer by clustering when the only label is "toxic".
N_CLUSTERS = 3

_STEM_BYTES = (4, 5, 6)
_FREQUENT, _WINDOW_WORDS = b"+", 200
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)

# Critical value of the G-test at p = 0.0001.
_MIN_G_STATISTIC = 15.1

# Above this many rows (about 30 MB), labels are joined to texts by shuffle instead of broadcast.
_MAX_BROADCAST_ROWS = 1_000_000


def extract_terms(text: bytes, prefixes: Container[bytes] | None = None) -> set[bytes]:
    """Return the text's lowercased words and their stems (short prefixes shared by word forms).

    A stem that repeats within 200 consecutive words adds an extra term, because an isolated match
    is weaker evidence. `prefixes` saves time by skipping words whose shortest stem is not in it.
    """
    words = (
        text.decode(errors="replace")
        .lower()
        .encode()
        .translate(_PUNCTUATION_TO_SPACE)
        .split()
    )
    min_stem_length = min(_STEM_BYTES)
    indexed_words = [
        (position, word)
        for position, word in enumerate(words)
        if prefixes is None or word[:min_stem_length] in prefixes
    ]
    terms = {word for _, word in indexed_words}
    for length in _STEM_BYTES:
        last_seen = {}
        for position, word in indexed_words:
            stem = word[:length]
            if stem in last_seen and position - last_seen[stem] < _WINDOW_WORDS:
                terms.add(stem + _FREQUENT)
            last_seen[stem] = position
        terms.update(last_seen)
    return terms


@dataclass(frozen=True)
class ToxicityModel:
    """A chain with one classifier per category. The last one predicts overall toxicity."""

    categories: tuple[str, ...]
    links: tuple[CategoryModel, ...]
    out_of_fold_accuracy: Mapping[str, float | None]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        categories: Sequence[str] = ("toxic",),
        n_kinds: int = 0,
        max_train_rows: int = MAX_TRAIN_ROWS,
        n_folds: int = N_FOLDS,
    ) -> "ToxicityModel":
        """Train on at most `max_train_rows` labelled documents, sampled by a hash of their ids.

        `labels` has `doc_id` and a binary column for each of `categories`, the most general last.
        `n_kinds` prepends that many categories to the chain, named from `kind_1`, by clustering
        the last category's positive examples. Each classifier uses all terms that pass a
        significance test, which is repeated with each fold held out.

        Null labels are unknown, and conflicting labels resolve to 1. Texts are deduplicated, so
        no text appears in two folds. Null ids never match.
        """
        names = (*(f"kind_{i + 1}" for i in range(n_kinds)), *categories)
        sample = stage(_training_sample(docs, labels, categories, max_train_rows))
        sample = sample.withColumn(
            "fold", F.pmod("text_hash", F.lit(n_folds)).cast("int")
        )
        selected_terms = _select_discriminative_terms(sample, len(categories), n_folds)
        postings, y_true, folds = _collect_training_data(
            sample, sorted(set().union(*selected_terms.values()))
        )

        y_true = y_true.reshape(-1, len(categories))
        y_overall = y_true[:, -1]
        y_clusters = cluster_positive_rows(
            select_positive_terms(postings, postings, y_overall), y_overall, n_kinds
        )
        y_true = np.hstack([y_clusters, y_true])
        candidates = {
            (n_kinds + category, fold): terms
            for (category, fold), terms in selected_terms.items()
        }
        for fold in (*range(n_folds), None):
            y_train = (
                y_overall
                if fold is None
                else np.where(folds == fold, np.nan, y_overall)
            )
            terms = list(
                select_positive_terms(
                    postings, selected_terms[len(categories) - 1, fold], y_train
                )
            )
            candidates |= {(cluster, fold): terms for cluster in range(n_kinds)}
        classifiers, oof_probs = fit_chain(postings, y_true, folds, candidates)
        correct_masks = (
            ((probs >= 0.5) == y)[~np.isnan(y)]
            for probs, y in zip(oof_probs.T, y_true.T)
        )
        accuracy = {
            name: float(mask.mean()) if len(mask) else None
            for name, mask in zip(names, correct_masks)
        }
        return cls(names, tuple(classifiers), accuracy)

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return `doc_id`, each `p_<category>`, and the `toxic` and `kept` flags for every row.

        A row is toxic if the last probability is at least `threshold`. Texts are not truncated. A
        null text is treated as empty and gets the lowest score. Null or duplicate ids pass through.
        A category with no positive training examples has a null probability and flags nothing.
        """
        scored = docs.select(doc_id(), self._probabilities().alias("p"))
        is_toxic = F.element_at("p", -1) >= threshold
        prob_cols = (
            F.when(F.lit(classifier.is_trained), F.col("p")[i]).alias(f"p_{name}")
            for i, (name, classifier) in enumerate(zip(self.categories, self.links))
        )
        return scored.select(
            "doc_id", *prob_cols, is_toxic.alias("toxic"), (~is_toxic).alias("kept")
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the input rows that `score` marks as `kept`, unchanged."""
        return docs.filter(F.element_at(self._probabilities(), -1) < threshold)

    @cached_property
    def vocabulary(self) -> frozenset[bytes]:
        """The terms used by any classifier in the chain."""
        return frozenset().union(
            *(classifier.term_weights for classifier in self.links)
        )

    def _probabilities(self) -> Column:
        classifiers = self.links
        vocabulary = self.vocabulary
        prefixes = {
            term.removesuffix(_FREQUENT)[: min(_STEM_BYTES)] for term in vocabulary
        }

        @F.arrow_udf("array<double>")
        def predict_probabilities(texts: pa.Array) -> pa.Array:
            doc_terms = [
                extract_terms(text.as_py(), prefixes) & vocabulary for text in texts
            ]
            return as_lists(predict_chain(classifiers, doc_terms))

        return predict_probabilities(utf8())


def _training_sample(
    docs: DataFrame, labels: DataFrame, categories: Sequence[str], max_rows: int
) -> DataFrame:
    """Sample labelled documents and return `text_hash`, `labels` and `terms` per distinct text."""
    label_cols = [f"label_{i}" for i in range(len(categories))]
    binary_labels = (F.col(name).cast("boolean").cast("int") for name in categories)
    valid_labels = (
        labels.select(doc_id(), *binary_labels)
        .toDF("doc_id", *label_cols)
        .dropna("all", subset=label_cols)
    )
    label_aggs = [F.max(column).alias(column) for column in label_cols]
    labelled = stage(
        valid_labels.groupBy("doc_id")
        .agg(*label_aggs)
        .join(docs.select(doc_id()), "doc_id", "left_semi")
    )
    # Downsample to about twice `max_rows` first so the sort and limit stay small at any scale.
    sample_key = F.shiftrightunsigned(
        F.xxhash64(F.lit(SEED), F.lit("train"), "doc_id"), 1
    )
    downsampled = labelled.filter(
        sample_key < 2.0**63 * (2 * max_rows + 100) / max(1, labelled.count())
    )
    sample = downsampled.orderBy(sample_key).limit(max_rows)
    sample = F.broadcast(sample) if max_rows <= _MAX_BROADCAST_ROWS else sample
    texts = (
        docs.select(doc_id(), utf8())
        .join(sample, "doc_id")
        .groupBy("text")
        .agg(*label_aggs)
    )

    def tokenize(rows: Rows) -> Rows:
        return (
            (text_hash, row_labels, list(extract_terms(text)))
            for text_hash, row_labels, text in rows
        )

    examples = texts.select(F.xxhash64("text"), F.array(*label_cols), "text")
    return map_rows(
        examples, tokenize, "text_hash bigint, labels array<int>, terms array<binary>"
    )


def _select_discriminative_terms(
    sample: DataFrame, n_categories: int, n_folds: int
) -> dict[tuple[int, int | None], list[bytes]]:
    """Select terms associated with positive labels by a G-test, per category and held-out fold."""
    category_folds = list(product(range(n_categories), [*range(n_folds), None]))
    count_aggs = [F.count_if(F.array_max("labels") == 1).alias("any_positive")]
    for category, fold in category_folds:
        label = F.col("labels")[category]
        label = label if fold is None else F.when(F.col("fold") == fold, label)
        count_aggs.append(F.count(label).alias(f"known_{category}_{fold}"))
        count_aggs.append(F.count_if(label == 1).alias(f"positive_{category}_{fold}"))
    totals = sample.agg(*count_aggs).first()

    def count_excluding_fold(category: int, fold: int | None) -> Column:
        counts = {"category": F.lit(category), "held_out": F.lit(fold).cast("int")}
        for metric in ("known", "positive"):
            total_col = f"{metric}_{category}_{None}"
            fold_col = f"{metric}_{category}_{fold}"
            counts[metric] = F.col(total_col) - (0 if fold is None else F.col(fold_col))
            counts[f"all_{metric}"] = F.lit(
                totals[total_col] - (0 if fold is None else totals[fold_col])
            )
        return record(**counts)

    def log_likelihood(positive: Column, known: Column) -> Column:
        counts = positive, known - positive, known
        pos_term, neg_term, total_term = (
            count * F.log(F.greatest(count, F.lit(1))) for count in counts
        )
        return pos_term + neg_term - total_term

    positive = F.col("positive")
    known = F.col("known")
    all_positive = F.col("all_positive")
    all_known = F.col("all_known")
    g_statistic = 2 * (
        log_likelihood(positive, known)
        + log_likelihood(all_positive - positive, all_known - known)
        - log_likelihood(all_positive, all_known)
    )
    significant_terms = (
        sample.select("fold", "labels", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(*count_aggs)
        .filter(F.col("any_positive") > 1)
        .select(
            "term", F.inline(F.array(*starmap(count_excluding_fold, category_folds)))
        )
        .filter((positive > 1) & (positive * all_known > all_positive * known))
        .select("category", "held_out", "term", g_statistic.alias("evidence"))
        .filter(F.col("evidence") >= _MIN_G_STATISTIC)
    )
    selected_terms = defaultdict(list)
    for row in sorted(
        significant_terms.collect(), key=lambda row: (-row.evidence, row.term)
    ):
        selected_terms[row.category, row.held_out].append(bytes(row.term))
    return selected_terms


def _collect_training_data(
    sample: DataFrame, vocabulary: list[bytes]
) -> tuple[Postings, np.ndarray, np.ndarray]:
    """Collect the postings for `vocabulary`, the labels and the folds in a deterministic order."""
    term_to_id = {term: term_id for term_id, term in enumerate(vocabulary)}

    def encode_terms(rows: Rows) -> Rows:
        return (
            (*rest, [term_to_id[term] for term in terms if term in term_to_id])
            for *rest, terms in rows
        )

    schema = "text_hash bigint, fold int, labels array<int>, terms array<int>"
    encoded = map_rows(
        sample.select("text_hash", "fold", "labels", "terms"), encode_terms, schema
    )
    examples = encoded.toArrow().sort_by("text_hash")
    term_lists = examples["terms"].combine_chunks()
    term_ids = term_lists.flatten().to_numpy()
    row_indices = term_lists.value_parent_indices().to_numpy()
    end_offsets = np.bincount(term_ids, minlength=len(vocabulary)).cumsum()
    postings = dict(
        zip(
            vocabulary,
            np.split(row_indices[term_ids.argsort(stable=True)], end_offsets),
        )
    )
    return (
        postings,
        np.array(examples["labels"].to_pylist(), float),
        examples["fold"].to_numpy(),
    )
