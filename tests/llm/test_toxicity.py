"""Toxicity classifier tests. Abusive words are synthetic, except those in the provided corpus."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from creaseline.llm import classifier_chain
from creaseline.llm.categories import cluster_positive_rows
from creaseline.llm.classifier_chain import (
    CategoryModel,
    fit_chain,
    predict_chain,
    to_postings,
)
from creaseline.llm.queries import read_corpus_table
from creaseline.llm.toxicity import N_CLUSTERS, ToxicityModel, extract_terms
from tests.llm.made_up import (
    assert_columns_untouched,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support.rows import collect_column

FOLDS = np.arange(200) % 5


def make_candidate_terms(*terms_per_category):
    indexed_terms = enumerate(terms_per_category)
    return {
        (i, fold): terms for i, terms in indexed_terms for fold in (*range(5), None)
    }


def test_later_classifier_uses_earlier_probability_as_feature():
    labels = np.array([[i < 40] * 2 for i in range(200)], float)
    postings = to_postings([{b"grub"} if i < 40 else set() for i in range(200)])
    classifiers, _ = fit_chain(
        postings, labels, FOLDS, make_candidate_terms([b"grub"], [])
    )
    assert not classifiers[1].term_weights
    assert predict_chain(classifiers, [{b"grub"}, set()]).round().tolist() == [
        [1, 1],
        [0, 0],
    ]


def test_overfitted_classifier_gets_zero_weight_downstream():
    labels = np.array([[i < 40] * 2 for i in range(200)], float)
    postings = to_postings([{b"only in %d" % i} for i in range(200)])
    classifiers, out_of_fold = fit_chain(
        postings, labels, FOLDS, make_candidate_terms(list(postings), [])
    )
    assert len(classifiers[0].term_weights) == 40 and out_of_fold[:, 0].max() < 0.5
    assert classifiers[1].earlier_weights == (0.0,)


def test_repeated_stem_is_detected_within_200_word_window():
    for gap, expected in ((198, True), (199, False)):
        text = f"{random_text(150, 1)} zorching {random_text(gap, 2)} zorched {random_text(900, 3)}".encode()
        assert (b"zorch+" in extract_terms(text)) == expected
        assert (b"zorch+" in extract_terms(text, {b"zorc"})) == expected


def test_stem_features_detect_toxic_passage_in_long_clean_text(spark):
    model = ToxicityModel(
        ("toxic",), (CategoryModel(-4.0, (), {b"zorch": 1.0, b"zorch+": 7.0}),), {}
    )
    passage = "zorching zorched zorcher zorches zorchy"
    clean = random_text(25_000, 1)
    texts = passage, f"{clean} {passage} {clean}", f"zorching {clean} zorched"
    scores = model.score(documents(spark, *texts)).orderBy("doc_id").collect()
    assert [row.toxic for row in scores] == [True, True, False]
    assert scores[0].p_toxic == scores[1].p_toxic


def test_fit_converges_to_dense_optimum_or_raises(monkeypatch):
    rng = np.random.default_rng(0)
    dense = rng.random((200, 12)) < 0.3
    labels = (
        rng.random((200, 1)) < 0.1 + 0.2 * dense[:, :4].sum(axis=1, keepdims=True)
    ) * 1.0
    postings = {
        b"%d" % i: np.flatnonzero(has_term) for i, has_term in enumerate(dense.T)
    }
    monkeypatch.setattr(classifier_chain, "_TOLERANCE", 1e-7)
    (classifier,), _ = fit_chain(
        postings, labels, FOLDS, make_candidate_terms(list(postings))
    )
    weights = np.array([classifier.term_weights.get(term, 0) for term in postings])
    errors = 1 / (1 + np.exp(-classifier.intercept - dense @ weights)) - labels[:, 0]
    gradient = (
        errors @ dense
        + classifier_chain.L1_PENALTY
        + classifier_chain.L2_PENALTY * weights
    )
    assert np.minimum(weights, gradient) == pytest.approx(0, abs=1e-4)

    monkeypatch.setattr(classifier_chain, "_HOPELESS_SWEEPS", 2)
    with pytest.raises(ArithmeticError, match="did not converge"):
        fit_chain(postings, labels, FOLDS, make_candidate_terms(list(postings)))


def test_positive_examples_are_clustered_by_shared_terms():
    term_sets = (
        [{b"grub", b"nik"}] * 9
        + [{b"zorch", b"will"}] * 6
        + [{b"blat"}] * 3
        + [{b"grub"}] * 2
    )
    labels = cluster_positive_rows(
        to_postings(term_sets), np.array([1] * 18 + [0, np.nan]), 4
    )
    assert labels[:18].argmax(axis=1).tolist() == [0] * 9 + [1] * 6 + [2] * 3
    assert (
        labels[:19].sum(axis=0).tolist() == [9, 6, 3, 0] and np.isnan(labels[19]).all()
    )


def test_all_predictive_terms_are_candidates_and_empty_cluster_scores_null(spark):
    toxic_text = random_text(700, "rant")
    docs = documents(
        spark,
        *(f"{toxic_text} {i}" if i <= 30 else random_text(9, i) for i in range(1, 91)),
    )
    labels = docs.select("doc_id", (F.col("doc_id") <= 30).alias("toxic"))
    with pytest.MonkeyPatch.context() as patch:
        candidate_terms = []
        fit_link = classifier_chain._fit_link

        def fit_link_spy(postings, terms, *args):
            candidate_terms.append(terms)
            return fit_link(postings, terms, *args)

        patch.setattr(classifier_chain, "_fit_link", fit_link_spy)
        model = ToxicityModel.fit(docs, labels, n_kinds=2)
    assert set(candidate_terms[-1]) >= set(toxic_text.encode().split())
    score = model.score(documents(spark, toxic_text)).first()
    assert score.p_kind_1 > 0.9 and score.p_kind_2 is None and score.toxic


def test_held_out_documents_are_classified_accurately(spark, data_folder):
    corpus = str(data_folder / "sf0.1")
    docs, labels = (
        read_corpus_table(spark, corpus, table) for table in ("documents", "labels")
    )
    labelled_df = labels.join(docs, "doc_id")
    is_held_out = F.pmod(F.xxhash64("text"), F.lit(4)) == 0
    model = ToxicityModel.fit(
        docs, labelled_df.filter(~is_held_out), n_kinds=N_CLUSTERS
    )
    assert model.categories == ("kind_1", "kind_2", "kind_3", "toxic")
    assert all(classifier.term_weights for classifier in model.links)
    assert model.out_of_fold_accuracy["toxic"] > 0.92

    truth_df = (
        labelled_df.filter(is_held_out)
        .select("doc_id", F.col("toxic").alias("truth"))
        .dropna()
    )
    scores_by_label = model.score(docs).join(truth_df, "doc_id").groupBy("truth")
    positive_rates = dict(
        scores_by_label.agg(F.avg(F.col("toxic").cast("int"))).collect()
    )
    assert positive_rates[0] < 0.02 and positive_rates[1] >= 0.9


def test_explicit_categories_edge_case_rows_and_max_train_rows(spark):
    suffixes = ["", " thank you", " I will", " you grubnik", " I will zorch you"]
    texts = [random_text(20, i) + suffixes[i % 5] for i in range(1, 401)]
    labels = [(i, i % 5 == 3, i % 5 == 4, int(i % 5 > 2)) for i in range(1, 401)]
    labels += [
        labels[0],
        (3, None, None, 0),
        (None, True, True, 1),
        (999, None, None, None),
    ]
    labels = spark.createDataFrame(
        labels, "doc_id int, insult boolean, threat boolean, toxic int"
    )
    train_df = with_clashing_columns(documents(spark, *texts))
    model = ToxicityModel.fit(
        train_df, labels, ["insult", "threat", "toxic"], max_train_rows=150
    )

    long_row = (3, random_text(50_000, 0) + " Zorching!", None)
    rows = [(1, None, None), (2, "", None), long_row, long_row, (None, "GRUBNIK", None)]
    docs = with_clashing_columns(documents(spark, *rows))
    scores = model.score(docs).orderBy("doc_id").collect()
    predictions = [
        (row.p_insult > 0.5, row.p_threat > 0.5, row.toxic, row.kept) for row in scores
    ]
    assert predictions == [
        (1, 0, 1, 0),
        (0, 0, 0, 1),
        (0, 0, 0, 1),
        (0, 1, 1, 0),
        (0, 1, 1, 0),
    ]
    assert_columns_untouched(model.drop_toxic(docs), docs)
    assert collect_column(model.drop_toxic(docs), "doc_id", "doc_id") == [1, 2]

    small_sample_model = ToxicityModel.fit(train_df, labels, max_train_rows=5)
    assert not small_sample_model.vocabulary
