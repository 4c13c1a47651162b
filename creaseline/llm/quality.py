"""Quality filtering: remove per-host boilerplate lines and reject short or repetitive documents."""

import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from creaseline.functions.basic import let, alias_columns
from creaseline.llm.frames import (
    Rows,
    enrich,
    doc_id,
    fingerprint,
    map_rows,
    unique_column_name,
    utf8,
)
from creaseline.llm.minhash import MinHash
from creaseline.llm.words import window_hashes
from creaseline.operators.relational import skew_safe_join
from creaseline.runtime import stage

REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"

_DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"000000000")
_IGNORED_IN_LINES = (string.whitespace + string.punctuation).encode()

_TEXT_KEYS = ["host", "text_key"]
_METRICS_SCHEMA = """
    doc_id bigint, host string, text_key binary, n_words bigint, word_chars bigint,
    n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    line_numbers array<int>, line_hashes array<bigint>, line_words array<int>
"""


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for boilerplate removal and document filtering.

    A line is boilerplate if its document frequency on a host exceeds both `max_line_documents` and
    `max_line_percent`. A multi-word line is also boilerplate above `max_phrase_documents`,
    regardless of host size. Single-word lines are not, as large hosts repeat them by chance.
    """

    max_line_documents: int = 3
    max_line_percent: int = 1
    min_words: int = 20
    min_kept_percent: int = 50
    max_repeat_percent: int = 30
    max_phrase_documents: int = 20


def evaluate_quality(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host_col: str = "source",
) -> DataFrame:
    """Return quality metrics and a pass/fail verdict for each row.

    - `n_words`, `word_chars` and `n_symbols` count words, their characters and `#*$%&|<>`.
    - `n_dup_lines` counts non-blank lines that duplicate an earlier line.
    - `n_repeat_words` counts words covered by any word 8-gram that repeats within the text.
    - `base_failed` flags a text with too few words or too many repeated words.
    - `removed_lines` lists the zero-based indices of the host's boilerplate lines. Line comparison
      ignores case, whitespace and ASCII punctuation, and treats all digits as equal.
    - `kept` is true unless the text failed the base checks or the retention check, which requires
      `kept_words` after boilerplate removal to meet both a minimum count and a minimum percentage.

    Identical texts count once towards line frequency. A text that would fail the retention check
    is also counted together with its candidate original (the failing text to which most of its
    boilerplate is attributed) if the two are near duplicates. This leaves mirrored or revised
    articles for deduplication instead of removing them as boilerplate. Duplicate rows get the same
    verdict. A null text is treated as empty and fails. Null is treated as a separate host. The id
    is only passed through and may be null.
    """
    return _compute_verdicts(docs, thresholds, host_col).drop("host", "text_key")


def apply_quality_rules(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host_col: str = "source",
) -> DataFrame:
    """Return rows that pass `evaluate_quality`, with the same columns and boilerplate removed."""
    join_keys = _row_keys(host_col)
    removed_col = unique_column_name(docs, "removed_lines")
    passed = _compute_verdicts(docs, thresholds, host_col).filter("kept")
    removals = passed.select(
        *join_keys, F.col("removed_lines").alias(removed_col)
    ).distinct()
    cleaned = _remove_lines(F.col("text"), F.col(removed_col))
    return (
        enrich(docs, removals, join_keys, "inner")
        .withColumn("text", cleaned)
        .drop(removed_col)
    )


def _row_keys(host_col: str) -> dict[str, Column]:
    return {
        "doc_id": doc_id(),
        "host": F.col(host_col).cast("string"),
        "text_key": fingerprint(utf8()),
    }


def _compute_verdicts(
    docs: DataFrame, thresholds: QualityThresholds, host_col: str
) -> DataFrame:
    """Compute verdicts from per-host line frequencies, in up to two passes.

    The first pass counts distinct texts per line. The second merges near duplicates that failed
    the retention check. Counts can only decrease, so it reads just the lines found frequent before.
    """
    texts = docs.select(*alias_columns(**_row_keys(host_col)), utf8())
    metrics = stage(map_rows(texts, _compute_metrics, _METRICS_SCHEMA))
    host_counts = stage(
        metrics.groupBy("host").agg(F.count_distinct("text_key").alias("host_texts"))
    )
    lines = metrics.select(
        "host",
        "text_key",
        F.inline(F.arrays_zip("line_numbers", "line_hashes", "line_words")),
    ).toDF("host", "text_key", "number", "line", "words")
    frequent_lines = stage(
        _find_frequent_lines(lines, F.col("text_key"), host_counts, thresholds)
    )

    verdicts = _apply_thresholds(metrics, frequent_lines, thresholds)
    removed_words = (F.col("n_words") - F.col("kept_words")).alias("lost")
    low_retention = stage(
        verdicts.filter("NOT (kept OR base_failed)")
        .select(*_TEXT_KEYS, removed_words)
        .distinct()
    )
    if low_retention.isEmpty():
        return verdicts
    duplicates = _verify_near_duplicates(
        _find_candidate_originals(
            skew_safe_join(frequent_lines, low_retention, _TEXT_KEYS)
        ),
        texts,
    )
    with_originals = skew_safe_join(frequent_lines, duplicates, _TEXT_KEYS, "left")
    canonical_key = F.coalesce("original", "text_key")
    return _apply_thresholds(
        metrics,
        _find_frequent_lines(with_originals, canonical_key, host_counts, thresholds),
        thresholds,
    )


def _find_candidate_originals(lines: DataFrame) -> DataFrame:
    """Select at most one candidate `original` per text to avoid a quadratic number of comparisons.

    Each line is attributed to the text containing it with the most removed words (`lost`). A text's
    original is the text to which most of its words are attributed. Ties are broken by highest
    `lost`, then highest fingerprint.
    """
    line_owners = lines.groupBy("host", "line").agg(
        F.max(F.struct("lost", "text_key")).alias("hub")
    )
    by_owner = skew_safe_join(lines, line_owners, ["host", "line"]).groupBy(
        *_TEXT_KEYS, "hub"
    )
    original = F.max(F.struct("words", "hub"))["hub"]["text_key"].alias("original")
    candidates = (
        by_owner.agg(F.sum("words").alias("words")).groupBy(_TEXT_KEYS).agg(original)
    )
    return stage(candidates.filter("original != text_key"))


def _verify_near_duplicates(
    pairs: DataFrame, texts: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Keep the pairs whose full shingle sets meet the deduplication similarity threshold."""

    def filter_similar(rows: Rows) -> Rows:
        for *pair, text, original_text in rows:
            if minhash.are_similar(
                minhash.shingles(text), minhash.shingles(original_text)
            ):
                yield tuple(pair)

    text_keys = pairs.select(
        F.explode(F.array("text_key", "original")).alias("text_key")
    ).distinct()
    text_lookup = skew_safe_join(
        texts.select("text_key", "text"), stage(text_keys), ["text_key"], "semi"
    )
    text_lookup = stage(text_lookup.dropDuplicates(["text_key"]))
    originals = text_lookup.toDF("original", "original_text")
    with_texts = skew_safe_join(
        skew_safe_join(pairs, text_lookup, ["text_key"]), originals, ["original"]
    )
    return stage(
        map_rows(
            with_texts, filter_similar, "host string, text_key binary, original binary"
        )
    )


def _find_frequent_lines(
    lines: DataFrame,
    doc_key: Column,
    host_counts: DataFrame,
    thresholds: QualityThresholds,
) -> DataFrame:
    """Find lines above both line thresholds (`above_both`) or the phrase threshold, per host."""
    doc_freq = F.col("holders")
    above_count = doc_freq > thresholds.max_line_documents
    above_percent = 100 * doc_freq > thresholds.max_line_percent * F.col("host_texts")
    above_phrase_count = doc_freq > thresholds.max_phrase_documents
    line_counts = (
        lines.groupBy("host", "line")
        .agg(F.count_distinct(doc_key).alias("holders"))
        .filter(above_count | above_phrase_count)
    )
    frequent_lines = (
        skew_safe_join(line_counts, host_counts, ["host"])
        .withColumn("above_both", above_count & above_percent)
        .filter(F.col("above_both") | above_phrase_count)
        .select("host", "line", "above_both")
    )
    occurrences = lines.select("host", "text_key", "number", "line", "words")
    return skew_safe_join(occurrences, frequent_lines, ["host", "line"]).distinct()


def _apply_thresholds(
    metrics: DataFrame, frequent_lines: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Return each row's metrics with its verdict after boilerplate removal."""
    removals = (
        frequent_lines.filter(F.col("above_both") | (F.col("words") > 1))
        .groupBy(_TEXT_KEYS)
        .agg(
            F.sort_array(F.collect_list("number")).alias("numbers"),
            F.sum("words").alias("removed_words"),
        )
    )
    doc_metrics = metrics.drop("line_numbers", "line_hashes", "line_words")
    n_words = F.col("n_words")
    kept_words = n_words - F.coalesce("removed_words", F.lit(0))
    is_repetitive = (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    base_failed = (n_words < thresholds.min_words) | is_repetitive
    retention_failed = (kept_words < thresholds.min_words) | (
        100 * kept_words < thresholds.min_kept_percent * n_words
    )
    verdict_cols = {
        "base_failed": base_failed,
        "kept": ~base_failed & ~retention_failed,
        "kept_words": kept_words,
        "removed_lines": F.coalesce("numbers", F.array().cast("array<int>")),
    }
    with_removals = skew_safe_join(doc_metrics, removals, _TEXT_KEYS, "left")
    return with_removals.withColumns(verdict_cols).drop("numbers", "removed_words")


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    return F.when(F.size(line_numbers) == 0, text).otherwise(
        let(F.split(text, "\n"), join_remaining)
    )


def _compute_metrics(rows: Rows) -> Rows:
    for *keys, text in rows:
        words, lines, line_numbers, word_counts = [], [], [], []
        for line_number, line in enumerate(text.split(b"\n")):
            if line_words := line.split():
                words += line_words
                lines.append(line)
                line_numbers.append(line_number)
                word_counts.append(len(line_words))
        yield (
            *keys,
            len(words),
            len(b"".join(words).decode(errors="replace")),
            len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)),
            _count_repeated_words(words),
            line_numbers,
            [_line_hash(line) for line in lines],
            word_counts,
        )


def _line_hash(line: bytes) -> int:
    lowered = line.decode(errors="replace").lower().encode()
    return xxh3_64_intdigest(lowered.translate(_DIGITS_TO_ZERO, _IGNORED_IN_LINES)) - (
        1 << 63
    )


def _count_repeated_words(words: list[bytes]) -> int:
    ngram_hashes = window_hashes(words, REPEAT_WINDOW)
    sorted_hashes = np.sort(ngram_hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicate_hashes):
        return 0
    starts = np.flatnonzero(np.isin(ngram_hashes, duplicate_hashes))
    return int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum()) + REPEAT_WINDOW
