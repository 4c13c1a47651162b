"""Predefined queries over a folder of `documents`, `labels`, `embeddings` and `benchmark`."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseline.functions.basic import alias_columns
from creaseline.llm.bpe import encode_documents
from creaseline.llm.lexical_search import rank_documents
from creaseline.llm.lm_scoring import score_documents
from creaseline.llm.minhash import MinHash
from creaseline.llm.mixing import cyclic_weights, mix_sources, compute_sampling_rates
from creaseline.llm.near_duplicates import near_duplicate_groups
from creaseline.llm.quality import evaluate_quality
from creaseline.llm.search import BlockIndex, quantize
from creaseline.llm.token_counts import count_tokens
from creaseline.llm.toxicity import N_CLUSTERS, ToxicityModel
from creaseline.llm.unigram import UnigramModel
from creaseline.llm.words import word_count
from creaseline.operators.relational import skew_safe_join
from creaseline.runtime import repartition_scan, stage

BPE_FILE = "word_bpe_49k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder without transforming it."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"Give the folder that holds {name}, or name it in TOKENIZER_DIR."
        )
    return os.path.join(folder, name)


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    vocab_path = tokenizer_file(BPE_FILE, tokenizer_folder)
    encoded = encode_documents(_read_documents(spark, folder), vocab_path, decode=True)
    digests = alias_columns(
        n_tokens=F.size("ids").cast("bigint"),
        ids_sha256=F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256),
        decoded_sha256=F.sha2("decoded", 256),
    )
    return encoded.select("doc_id", *digests, "reused_chars")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, boilerplate line numbers and pass/fail verdict."""
    return evaluate_quality(_read_documents(spark, folder))


def unigram_token_counts(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Count the words and unigram tokens in each document."""
    model = UnigramModel.from_sentencepiece(
        tokenizer_file(SENTENCEPIECE_FILE, tokenizer_folder)
    )
    return count_tokens(_read_documents(spark, folder), model)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the copies and words sampled per document with cyclic source weights 1, 2, 3."""
    derived_cols = alias_columns(
        size=word_count("text"), row=F.monotonically_increasing_id()
    )
    docs = stage(
        read_corpus_table(spark, folder, "documents").select(
            "doc_id", "source", *derived_cols
        )
    )
    rates = compute_sampling_rates(docs, cyclic_weights(docs), F.col("size"))
    sample_counts = mix_sources(docs, rates).groupBy("row").count()
    n_copies = F.coalesce("count", F.lit(0))
    return (
        skew_safe_join(docs, rates, ["source"])
        .join(sample_counts, "row", "left")
        .withColumns({"taken": n_copies * F.col("size"), "copies": n_copies})
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "copies",
            "source",
            "rate",
        )
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group using four-word shingles."""
    return near_duplicate_groups(
        _read_documents(spark, folder), MinHash(shingle_words=4)
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top five matches by inner product for every 50th embedding, excluding itself."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding").alias("weights"))
    return BlockIndex.build(vectors).search(
        vectors.filter(F.col("vec_id") % 50 == 0), k=5
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity probability, overall and for three abuse categories."""
    docs = _read_documents(spark, folder)
    labels = read_corpus_table(spark, folder, "labels")
    return ToxicityModel.fit(docs, labels, n_kinds=N_CLUSTERS).score(docs)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log-probability under a trigram model trained on 6/7 of the corpus."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_documents(_read_documents(spark, folder), held_out)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each benchmark item."""
    return rank_documents(
        _read_documents(spark, folder), read_corpus_table(spark, folder, "benchmark")
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_scan(read_corpus_table(spark, folder, "documents"))
