"""License detection by TF-IDF cosine similarity and directory inheritance, entirely in the JVM."""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from creaseline.functions.basic import let, alias_columns
from creaseline.llm.frames import doc_id, fingerprint
from creaseline.llm.license_templates import PROPRIETARY, standard_templates
from creaseline.operators.relational import skew_safe_join, first_per_group
from creaseline.runtime import create_small_df, stage

MIN_COSINE = 0.7

# Matches LICENSE, COPYING.md, LICENCE-MIT.txt, etc., but not source files such as license.py.
LICENSE_FILE = r"(?i)^((un)?licen[cs]e|copying|copyright)([-_]\w[\w-]*(\.\d+)?)?(\.(txt|md|rst|lesser|lib))?$"

_PARAGRAPH_END = r"\n[ \t\r]*+\n"
_COMMENT_PARAGRAPH_END = r"\n[ \t\r#*/;%-]*+\n"
# These two patterns match a character first to avoid evaluating the lookbehind at every position.
_SENTENCE_END = r"\s(?:(?<=\n)|(?<=[.;!?]\s)(?<!\bv\.\s))"
_ZERO_FRACTION = r"\.(?<=\d\.)0\b"
_TOKEN = r"\p{L}+|\d+(?:\.\d+)?"
_VERSION_IN_NAME = r"-(\d+(?:\.[1-9]\d*)?)(?:\.0)?\z"
_NEGATION = (
    r"(?i)(?:\bnot|\bnever|\bno\s++longer|n['’]t)\W++(?:\w++\W++){0,2}?"
    r"(?:licen[cs]ed|released|distributed|available|covered)\W++(?:under|by)\b"
)

# A term occurring n times has weight at most 1 + ln n, and (1 + ln n)^2 <= (4 / e) * n.
_MAX_SQUARED_TF_PER_OCCURRENCE = 4 / math.e

# Similarities are rounded, so bounds must also accept values just below the threshold.
_TOLERANCE = 1e-6


def scan_licenses(
    files_df: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_cosine: float = MIN_COSINE,
) -> DataFrame:
    """Detect the license of each file, given its `doc_id`, `repo`, `path` and `text`.

    Headers may appear anywhere in the text. Every paragraph and sentence is compared with the
    (license, text) pairs in `templates`, unless a prefilter proves it cannot reach `min_cosine`.
    License files are always compared, both by passage and in full. A match must mention the same
    version as its template and must not contain a negation such as "is not licensed under".
    The result contains `doc_id`, `repo` and `path`, plus:

    - `declared` and `cosine`: the file's own license and its similarity. With multiple matches,
      grants take precedence over "All rights reserved", then the highest template coverage wins,
      then the first by name.
    - `all_declared`: all licenses the file matches, sorted.
    - `license` and `origin`: the declared license (`header` or `license_file`), falling back to
      that of the nearest enclosing directory with a license file (`inherited`), then to null
      (`unknown`). `inherited_from` is that file's path; if there are several, the first recognized
      one by path is used. An unrecognized license file may impose any restriction, so no license
      is inherited from it.

    A file with null or empty text declares no license but may inherit one. A file with a null path
    never inherits. A null `repo` is treated as a separate repository. Rows with null or duplicate
    ids each produce one output row.
    """
    index = _build_template_index(
        files_df.sparkSession, templates or standard_templates()
    )
    path_parts = F.filter(F.split("path", "/"), lambda part: ~part.isin("", "."))
    is_license_file = F.coalesce(
        F.try_element_at(path_parts, F.lit(-1)), F.lit("")
    ).rlike(LICENSE_FILE)
    file_cols = alias_columns(
        file=F.monotonically_increasing_id(),
        directory=F.slice(path_parts, 1, F.greatest(F.size(path_parts) - 1, F.lit(0))),
        is_license_file=is_license_file,
        passages=_extract_passages(
            F.col("text"), is_license_file, _gate(index, min_cosine)
        ),
    )
    parsed_df = stage(files_df.select(doc_id(), "repo", "path", *file_cols))
    declared_df = stage(_detect_declared_licenses(parsed_df, index, min_cosine))
    scanned_df = parsed_df.drop("passages").join(declared_df, "file", "left")
    resolved_df = skew_safe_join(
        scanned_df, _nearest_license_files(scanned_df), ["repo", "directory"], "left"
    )

    has_declared = F.isnotnull("declared")
    origin = (
        F.when(has_declared & F.col("is_license_file"), "license_file")
        .when(has_declared, "header")
        .when(F.isnotnull("inherited"), "inherited")
        .otherwise("unknown")
    )
    result_cols = alias_columns(
        license=F.coalesce("declared", "inherited"),
        origin=origin,
        declared=F.col("declared"),
        cosine=F.col("cosine"),
        all_declared=F.coalesce("all_declared", F.array().cast("array<string>")),
        inherited_from=F.when(~has_declared, F.col("license_path")),
    )
    return resolved_df.select("doc_id", "repo", "path", *result_cols)


def _extract_passages(
    text: Column, is_license_file: Column, prefilter: Callable[[Column], Column]
) -> Column:
    separators = (_PARAGRAPH_END, _COMMENT_PARAGRAPH_END, _SENTENCE_END)
    passages = F.concat(
        F.array(F.when(is_license_file, text)),
        *(F.split(text, sep) for sep in separators)
    )
    distinct_passages = F.array_distinct(F.array_compact(passages))
    return F.filter(
        distinct_passages, lambda passage: is_license_file | prefilter(passage)
    )


def _gate(index: DataFrame, min_cosine: float) -> Callable[[Column], Column]:
    """Build a shuffle-free prefilter that accepts every passage that could reach `min_cosine`.

    Cosine similarity is bounded by the norm of either unit vector restricted to the shared terms.
    A match therefore needs one of the template's key terms, and enough of its own norm must come
    from the template vocabulary. Each distinct out-of-vocabulary (OOV) term adds at least 1 to the
    passage's squared norm.

    Unigrams are checked first to avoid building bigrams for most prose. A known bigram starts with
    a known word, and every OOV word starts an OOV bigram unless it ends the passage.
    """
    entries = index.collect()
    min_cosine_sq = max(0.0, min_cosine - _TOLERANCE) ** 2
    vocabulary = [entry.term for entry in entries]
    key_terms = _select_key_terms(entries, min_cosine_sq)
    known_words = [term for term in vocabulary if " " not in term]

    def has_enough_overlap(n_known: Column, n_oov: Column) -> Column:
        return (
            1 - min_cosine_sq
        ) * _MAX_SQUARED_TF_PER_OCCURRENCE * n_known >= min_cosine_sq * n_oov

    def check_counts(
        terms: Column,
        known_terms: list[str],
        predicate: Callable[[Column, Column], Column],
    ) -> Column:
        return let(
            F.filter(terms, lambda term: ~term.isin(known_terms)),
            lambda oov: predicate(
                F.size(terms) - F.size(oov), F.size(F.array_distinct(oov))
            ),
        )

    def check_terms(terms: Column) -> Column:
        has_key_term = F.exists(terms, lambda term: term.isin(key_terms))
        return has_key_term & check_counts(terms, vocabulary, has_enough_overlap)

    def check_words(words: Column) -> Column:
        may_match = check_counts(
            words,
            known_words,
            lambda n_known, n_oov: has_enough_overlap(2 * n_known, 2 * n_oov - 1),
        )
        return may_match & let(_add_bigrams(words), check_terms)

    return lambda passage: let(_tokenize(passage), check_words)


def _select_key_terms(entries: Sequence[Row], min_cosine_sq: float) -> list[str]:
    """Select each template's rarest terms until its residual squared norm is below `min_cosine_sq`."""
    key_terms = set()
    residual_norm_sq = defaultdict(lambda: 1.0)
    for entry in sorted(entries, key=lambda entry: (-entry.idf, entry.term)):
        for posting in entry.postings:
            if residual_norm_sq[posting.template] >= min_cosine_sq:
                residual_norm_sq[posting.template] -= posting.unit**2
                key_terms.add(entry.term)
    return sorted(key_terms)


def _tokenize(text: Column) -> Column:
    """Split text into words and numbers, normalizing case, "licence" spelling and trailing ".0"."""
    normalized = F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))
    return F.regexp_extract_all(
        F.regexp_replace(normalized, _ZERO_FRACTION, ""), F.lit(_TOKEN), 0
    )


def _add_bigrams(words: Column) -> Column:
    """Append bigrams to the array of words, keeping duplicates."""
    bigrams = F.transform(
        words, lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1))
    )
    return F.concat(words, F.array_compact(bigrams))


def _term_frequencies(texts_df: DataFrame, *keys: str) -> DataFrame:
    """Compute the sublinear frequency `tf` of each `term` (unigram or bigram) in each `text`."""
    terms_df = texts_df.select(
        *keys, F.explode(let(_tokenize(F.col("text")), _add_bigrams)).alias("term")
    )
    return terms_df.groupBy(*keys, "term").agg((1 + F.log(F.count("*"))).alias("tf"))


def _build_template_index(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build an inverted index from `term` to `idf` and `postings`, with L2-normalized weights.

    Document frequency counts a term once per license, so phrases common to all licenses get a low
    weight and a file's result is independent of the other files. The idf is 1 for terms unique to
    one license and for out-of-vocabulary terms.
    """
    rows = [
        {"template": i, "license": name, "text": text}
        for i, (name, text) in enumerate(templates)
    ]
    templates_df = create_small_df(
        spark, rows, {"template": "int", "license": "string", "text": "string"}
    )
    n_licenses = F.lit(len({name for name, _ in templates}))
    doc_freq = F.size(F.collect_set("license").over(Window.partitionBy("term")))
    weight = F.col("tf") * F.col("idf")
    template_window = Window.partitionBy("template")
    unit_weight = (weight / F.col("length")).alias("unit")
    posting = F.struct(
        "template", "license", "length", unit_weight, "is_version", "has_version"
    )
    return stage(
        _term_frequencies(templates_df.coalesce(1), "template", "license")
        .withColumn("idf", F.log1p(n_licenses / doc_freq) / F.log1p(n_licenses))
        .withColumn("length", F.sqrt(F.sum(weight**2).over(template_window)))
        .withColumn(
            "is_version",
            F.col("term") == F.regexp_extract("license", _VERSION_IN_NAME, 1),
        )
        .withColumn("has_version", F.bool_or("is_version").over(template_window))
        .groupBy("term", "idf")
        .agg(F.collect_list(posting).alias("postings"))
    )


def _match_templates(
    passages: DataFrame, index: DataFrame, min_cosine: float
) -> DataFrame:
    """Return the best `license`, its `cosine` and template coverage (`covers`) per matched `passage`."""
    weight = F.col("tf") * F.coalesce("idf", F.lit(1.0))
    passage_norm = F.sqrt(F.sum(weight**2).over(Window.partitionBy("passage")))
    terms_df = skew_safe_join(
        _term_frequencies(passages, "passage"), index.drop("postings"), ["term"], "left"
    )
    known_terms_df = terms_df.withColumn("own_unit", weight / passage_norm).filter(
        F.isnotnull("idf")
    )
    # Round so that ties do not depend on floating-point summation order.
    cosine = F.round(F.sum(F.col("own_unit") * F.col("unit")), 9)
    scores_df = (
        skew_safe_join(known_terms_df, index.drop("idf"), ["term"])
        .select("passage", "own_unit", F.inline("postings"))
        .groupBy("passage", "template", "license", "length")
        .agg(
            *alias_columns(
                cosine=cosine, same_version=F.max("is_version") == F.max("has_version")
            )
        )
        .filter((F.col("cosine") >= min_cosine) & F.col("same_version"))
    )
    best_df = first_per_group(
        scores_df, ["passage"], F.desc("cosine"), "license", "template"
    )
    coverage = F.round(F.col("cosine") * F.col("length"), 6)
    return best_df.select("passage", "license", "cosine", coverage.alias("covers"))


def _detect_declared_licenses(
    parsed_df: DataFrame, index: DataFrame, min_cosine: float
) -> DataFrame:
    """Return the declared licenses of each matched `file`, deduplicating passages before scoring."""
    passages_df = parsed_df.select("file", F.explode("passages").alias("text"))
    passages_df = passages_df.withColumn("passage", fingerprint(F.col("text")))
    non_negated_df = passages_df.select("passage", "text").filter(
        ~F.col("text").rlike(_NEGATION)
    )
    deduplicated_df = non_negated_df.dropDuplicates(["passage"])
    matches_df = skew_safe_join(
        passages_df, _match_templates(deduplicated_df, index, min_cosine), ["passage"]
    )
    is_proprietary = F.col("license") == PROPRIETARY
    best_match = F.min(F.struct(is_proprietary, -F.col("covers"), "license", "cosine"))
    return matches_df.groupBy("file").agg(
        best_match["license"].alias("declared"),
        best_match["cosine"].alias("cosine"),
        F.sort_array(F.collect_set("license")).alias("all_declared"),
    )


def _nearest_license_files(scanned_df: DataFrame) -> DataFrame:
    """Return the `inherited` license and its `license_path` per `repo` and `directory`."""
    license_files_df = scanned_df.filter("is_license_file")
    order_by = (F.isnull("declared"), "path")
    directory_licenses_df = (
        first_per_group(license_files_df, ["repo", "directory"], *order_by, "declared")
        .select("repo", "directory", "declared", "path")
        .toDF("repo", "ancestor", "inherited", "license_path")
    )
    depths = F.sequence(F.lit(0), F.size("directory"))
    ancestors = F.transform(depths, lambda depth: F.slice("directory", 1, depth))
    directories_df = (
        scanned_df.select("repo", "directory")
        .filter(F.isnotnull("directory"))
        .distinct()
    )
    ancestors_df = directories_df.withColumn("ancestor", F.explode(ancestors))
    candidates_df = skew_safe_join(
        ancestors_df, directory_licenses_df, ["repo", "ancestor"]
    )
    return first_per_group(
        candidates_df, ["repo", "directory"], F.size("ancestor").desc()
    ).drop("ancestor")
