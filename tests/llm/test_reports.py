import hashlib
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from creaseline.llm import queries, queries_sql
from creaseline.runtime import stage
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    assert_columns_untouched,
    documents,
    with_clashing_columns,
)
from tests.support.rows import assert_same_rows, read_rows, collect_rows

QUERIES_WITH_SQL = {
    queries.quality_verdicts: queries_sql.QUALITY_VERDICTS,
    queries.near_duplicates: queries_sql.NEAR_DUPLICATES,
    queries.nearest_embeddings: queries_sql.NEAREST_EMBEDDINGS,
    queries.language_model_scores: queries_sql.LANGUAGE_MODEL_SCORES,
    queries.benchmark_matches: queries_sql.BENCHMARK_MATCHES,
}
QUERIES_WITHOUT_SQL = (
    queries.bpe_round_trip,
    queries.unigram_token_counts,
    queries.source_mix,
    queries.toxicity_scores,
    corpus_pipeline.run,
)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def tokenizer(tokenizer_folder):
    return Tokenizer.from_file(
        queries.tokenizer_file(queries.BPE_FILE, tokenizer_folder)
    )


@pytest.mark.parametrize("report", QUERIES_WITH_SQL)
def test_report_matches_reference_sql(spark, corpus, report):
    connection = duckdb.connect()
    for table in ("documents", "embeddings", "benchmark"):
        connection.execute(f"CREATE VIEW {table} AS FROM '{corpus}/{table}.parquet'")
    result = connection.sql(QUERIES_WITH_SQL[report])
    columns = result.columns
    assert_same_rows(
        report(spark, corpus), [dict(zip(columns, row)) for row in result.fetchall()]
    )


@pytest.mark.parametrize("report", [*QUERIES_WITH_SQL, *QUERIES_WITHOUT_SQL])
def test_report_returns_no_rows_for_empty_tables(
    spark, empty_corpus, tokenizer_folder, report
):
    assert report(spark, empty_corpus).collect() == []


def test_token_digests_match_tokenizers_library(spark, corpus, tokenizer):
    expected = read_rows(corpus, "documents")
    for row in expected:
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        row["n_tokens"], row["ids_sha256"] = len(ids), sha256(" ".join(map(str, ids)))
        row["decoded_sha256"] = sha256(tokenizer.decode(ids, skip_special_tokens=False))
    assert_same_rows(
        queries.bpe_round_trip(spark, corpus).drop("reused_chars"), expected
    )


def test_source_mix_allocates_full_word_budget_and_approximates_targets(spark, corpus):
    rows = collect_rows(queries.source_mix(spark, corpus))
    texts = {row["doc_id"]: row["text"] or "" for row in read_rows(corpus, "documents")}
    sizes = {doc_id: len(text.encode().split()) for doc_id, text in texts.items()}
    assert {row["doc_id"]: row["size"] for row in rows} == sizes and len(rows) == len(
        sizes
    )
    assert all(
        row["taken"] in {copies * row["size"] for copies in range(4)} for row in rows
    )

    targets = {row["source"]: row["target"] for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    for source, target in targets.items():
        source_rows = [row for row in rows if row["source"] == source]
        max_stddev = sum(row["size"] ** 2 / 4 for row in source_rows) ** 0.5
        assert sum(row["taken"] for row in source_rows) == pytest.approx(
            target, abs=3 * max_stddev
        )


def test_source_mix_targets_match_iterative_redistribution(spark, corpus):
    sizes = Counter()
    for row in read_rows(corpus, "documents"):
        sizes[row["source"]] += len((row["text"] or "").encode().split())
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {source: 1 + i % 3 for i, source in enumerate(sorted_sources)}, {}
    while True:
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in capped
        )
        words_per_weight = (sizes.total() - sum(capped.values())) / uncapped_weight
        targets = {
            source: words_per_weight * weight for source, weight in weights.items()
        } | capped
        if not (
            over_cap := {
                src: 3 * sizes[src] for src in sizes if targets[src] > 3 * sizes[src]
            }
        ):
            break
        capped |= over_cap
    actual_df = queries.source_mix(spark, corpus).select("source", "target").distinct()
    assert dict(actual_df.collect()) == pytest.approx(targets)


def test_repeated_word_and_line_counts_match_brute_force(spark, corpus):
    expected = read_rows(corpus, "documents")
    for row in expected:
        text, ngram_starts = (row["text"] or "").encode(), defaultdict(list)
        words, lines = text.split(), [
            line for line in text.split(b"\n") if line.split()
        ]
        for i in range(len(words) - 7):
            ngram_starts[tuple(words[i : i + 8])].append(i)
        repeat_starts = (
            i for starts in ngram_starts.values() if len(starts) > 1 for i in starts
        )
        row["n_repeat_words"] = len(
            {i + offset for i in repeat_starts for offset in range(8)}
        )
        row["n_dup_lines"] = sum(line in lines[:i] for i, line in enumerate(lines))
    quality_df = queries.quality_verdicts(spark, corpus)
    assert_same_rows(
        quality_df.select("doc_id", "n_repeat_words", "n_dup_lines"), expected
    )


def test_language_model_beats_unigram_baseline_on_held_out_documents(spark, season):
    held_out_df = queries.language_model_scores(spark, season).filter("held_out")
    score, base_score = held_out_df.groupBy().sum("score", "base_score").first()
    assert base_score < score < 0


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_cases_duplicates_and_column_collisions(
    spark, empty_corpus, name
):
    rows = [(i, text, None) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [rows[-1], (None, EDGE_CASE_TEXTS[-1], None)]
    docs = with_clashing_columns(
        documents(spark, *rows).withColumn("n_chars", F.length("text"))
    )
    result = stage(dict(corpus_pipeline.STAGES)[name](spark, docs, empty_corpus))
    distinct = {row for row in rows if row[1] != "ONE"}
    expected = {"quality_rules": rows[-3:], "near_duplicates": distinct}.get(name, rows)
    assert Counter(row.doc_id for row in result.collect()) == Counter(
        row[0] for row in expected
    )
    if name != "bpe_encoding":
        assert_columns_untouched(result, docs)


def test_every_pipeline_stage_takes_effect(spark, corpus, tokenizer):
    docs = queries.read_corpus_table(spark, corpus, "documents")
    outputs, input_dtypes = [], docs.dtypes
    for _, transform in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stage(transform(spark, docs, corpus))
        outputs.append(collect_rows(docs))
    cleaned, non_toxic, deduped, mixed, encoded = (
        Counter(r["doc_id"] for r in rows) for rows in outputs
    )

    quality_rows = collect_rows(queries.quality_verdicts(spark, corpus))
    assert set(cleaned) == {row["doc_id"] for row in quality_rows if row["kept"]}
    assert all(row["n_chars"] == len(row["text"]) for row in outputs[0])

    labels = {row["doc_id"]: row["toxic"] for row in read_rows(corpus, "labels")}
    before, after = (
        Counter(map(labels.get, doc_ids)) for doc_ids in (cleaned, non_toxic)
    )
    assert after[0] >= 0.99 * before[0] and after[1] <= 0.1 * before[1]

    texts = {row["doc_id"]: row["text"] for row in outputs[2]}
    assert deduped < non_toxic and len(set(texts.values())) == len(texts) > 0.75 * len(
        non_toxic
    )
    assert (
        set(mixed) < set(deduped) and 1 < max(mixed.values()) <= 3 and encoded == mixed
    )
    for row in outputs[4]:
        assert (
            row["ids"]
            == tokenizer.encode(texts[row["doc_id"]], add_special_tokens=False).ids
        )
