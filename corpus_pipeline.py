"""Pipeline that cleans, deduplicates, resamples and tokenizes raw documents into a training mix.

Every stage processes texts of any length without truncation and returns an empty DataFrame for
empty input. All stages except the last pass extra columns through unchanged, regardless of name.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseline.llm.bpe import encode_documents
from creaseline.llm.mixing import cyclic_weights, mix_sources, compute_sampling_rates
from creaseline.llm.near_duplicates import drop_near_duplicates
from creaseline.llm.quality import apply_quality_rules
from creaseline.llm.queries import BPE_FILE, read_corpus_table, tokenizer_file
from creaseline.llm.toxicity import N_CLUSTERS, ToxicityModel
from creaseline.runtime import repartition_scan, stage


def filter_low_quality_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Strip per-source boilerplate lines and drop short, repetitive or boilerplate-heavy documents.

    Null and empty texts count as short. A null source is treated as a separate source. Duplicate
    rows get the same result, and a line exactly at a threshold is kept.
    """
    cleaned = apply_quality_rules(repartition_scan(docs))
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier chain on the labelled documents and drop all documents classified as toxic.

    Null and empty texts get the lowest score, and a text exactly at the threshold is dropped. Rows
    with null or duplicate ids are scored by their text. If there are no toxic training examples,
    all rows are kept.
    """
    docs = repartition_scan(docs)
    labels = read_corpus_table(spark, sf_dir, "labels")
    return ToxicityModel.fit(docs, labels, n_kinds=N_CLUSTERS).drop_toxic(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster, ordered by id and then by text.

    Duplicate rows collapse to one. Null and empty texts never match another document, and rows with
    a null id are kept.
    """
    return drop_near_duplicates(repartition_scan(docs))


def resample_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to source weights of 1, 2, 3, ... Copies keep their id.

    The null source sorts last, and null and empty texts have zero weight. Duplicate rows are
    counted separately.
    """
    return mix_sources(docs, compute_sampling_rates(docs, cyclic_weights(docs)))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as BPE token ids, with a SHA-256 digest of the decoded text.

    Null and empty texts have no tokens. Rows with null or duplicate ids each produce one output row.
    """
    encoded = encode_documents(
        repartition_scan(docs), tokenizer_file(BPE_FILE), decode=True
    )
    n_tokens = F.size("ids").cast("bigint").alias("n_tokens")
    return encoded.select(
        "doc_id", n_tokens, "ids", F.sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("quality_rules", filter_low_quality_documents),
    ("toxicity", drop_toxic),
    ("near_duplicates", deduplicate),
    ("source_mix", resample_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Each reads the previous stage's Parquet output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
