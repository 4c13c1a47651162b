"""Brute-force reference implementations of the corpus queries in DuckDB SQL."""

from string import ascii_lowercase, ascii_uppercase

_LOWERED = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
_TERMS = rf"unnest(regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"

QUALITY_VERDICTS = rf"""
WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM texts
), runs AS (
    SELECT doc_id, start, string_agg(word, ' ') OVER eight AS run
    FROM places
    WINDOW eight AS (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER eight = 8
), windows AS (
    SELECT doc_id, start FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT place) AS n_repeat_words
    FROM (SELECT doc_id, unnest(range(start, start + 8)) AS place FROM windows)
    GROUP BY doc_id
), lines AS (
    SELECT *, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS n_words,
           regexp_replace(regexp_replace(lower(line), '[[:punct:]\x20\x09-\x0D]', '', 'g'),
                          '[0-9]', '0', 'g') AS normalised
    FROM (SELECT doc_id, source, sha256(text) AS text_key,
                 unnest(string_split(text, chr(10))) AS line,
                 generate_subscripts(string_split(text, chr(10)), 1) - 1 AS number
          FROM texts)
    WHERE n_words > 0
), hosts AS (
    SELECT source, count(DISTINCT text) AS n_texts FROM texts GROUP BY source
), lines_by_text AS (
    SELECT lines.*, n_texts,
           count(DISTINCT text_key) OVER (PARTITION BY lines.source, normalised) AS holders,
           (holders > 3 AND 100 * holders > n_texts) OR (holders > 20 AND n_words > 1) AS frequent
    FROM lines JOIN hosts ON lines.source IS NOT DISTINCT FROM hosts.source
), depleted AS (
    SELECT DISTINCT ON (source, text) doc_id, source, sha256(text) AS text_key, lost,
           regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') AS lowered
    FROM texts LEFT JOIN repeats USING (doc_id)
    JOIN (SELECT doc_id, sum(n_words) AS lost FROM lines_by_text WHERE frequent GROUP BY doc_id)
        USING (doc_id)
    WHERE len(words) >= 20 AND 100 * coalesce(n_repeat_words, 0) <= 30 * len(words)
      AND len(words) - lost < greatest(20, len(words) / 2)
), shingled AS (
    SELECT *, [array_to_string(lowered[i:i + 4], ' ') FOR i IN range(1, len(lowered) - 3)] AS runs
    FROM depleted
), credited AS (
    SELECT doc_id, hub, sum(n_words) AS n_words
    FROM (SELECT doc_id, n_words, max(struct_pack(lost, key := depleted.text_key, doc_id))
                     OVER (PARTITION BY depleted.source, normalised) AS hub
          FROM lines_by_text JOIN depleted USING (doc_id) WHERE frequent)
    GROUP BY doc_id, hub
), near_copies AS (
    SELECT own.source AS host, own.text_key AS copy_key, other.text_key AS original
    FROM (SELECT doc_id, arg_max(hub, (n_words, hub)) AS hub FROM credited GROUP BY doc_id) pairs
    JOIN shingled own ON own.doc_id = pairs.doc_id
    JOIN shingled other ON other.doc_id = pairs.hub.doc_id
    WHERE 100 * list_unique(list_intersect(own.runs, other.runs))
          >= 80 * list_unique(own.runs || other.runs)
), judged_lines AS (
    SELECT lines_by_text.*,
           count(DISTINCT coalesce(original, text_key))
               OVER (PARTITION BY source, normalised) AS n_groups,
           (n_groups > 3 AND 100 * n_groups > n_texts) OR (n_groups > 20 AND n_words > 1) AS removed
    FROM lines_by_text
    LEFT JOIN near_copies ON text_key = copy_key AND source IS NOT DISTINCT FROM host
), per_document AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines,
           sum(n_words) FILTER (removed) AS removed_words,
           list(number::INTEGER ORDER BY number) FILTER (removed) AS numbers
    FROM judged_lines GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       coalesce(per_document.n_dup_lines, 0) AS n_dup_lines,
       coalesce(repeats.n_repeat_words, 0) AS n_repeat_words,
       n_words < 20 OR 100 * coalesce(repeats.n_repeat_words, 0) > 30 * n_words AS base_failed,
       NOT base_failed
           AND n_words - coalesce(removed_words, 0) >= greatest(20, n_words / 2) AS kept,
       (n_words - coalesce(removed_words, 0))::BIGINT AS kept_words,
       coalesce(numbers, []) AS removed_lines
FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN per_document USING (doc_id)
"""

NEAR_DUPLICATES = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM texts
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER four AS shingle
    FROM places
    WINDOW four AS (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY count(*) OVER four = 4 OR start = 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n_common
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
), links AS (
    SELECT one, other
    FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n_common >= 80 * (a.n_shingles + b.n_shingles - n_common)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM texts
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS weights
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id,
           list_inner_product(query.weights, other.weights)::BIGINT AS score
    FROM vectors query JOIN vectors other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 5
"""

# A space serves as both the end-of-sequence and the beginning-of-sequence token.
LANGUAGE_MODEL_SCORES = rf"""
WITH RECURSIVE checksums(doc_id, digits, n_bits, crc) AS (
    SELECT DISTINCT doc_id, doc_id::VARCHAR, 0, 4294967295::BIGINT FROM documents
    UNION ALL
    SELECT doc_id, digits, n_bits + 1, xor(fed >> 1, (fed & 1) * 3988292384)
    FROM (SELECT *, if(n_bits % 8 = 0, xor(crc, ascii(digits[n_bits // 8 + 1])), crc) AS fed
          FROM checksums WHERE n_bits < 8 * length(digits))
), texts AS (
    SELECT doc_id, xor(crc, 4294967295) % 7 = 2 AS held_out,
           regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') AS words
    FROM documents JOIN checksums USING (doc_id) WHERE n_bits = 8 * length(digits)
), tokens AS (
    SELECT doc_id, held_out, unnest(words || [' ']) AS w, unnest([' '] || words) AS v,
           unnest(([NULL, ' '] || words)[:-2]) AS u
    FROM texts
), ones AS (SELECT w, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY ALL
), twos AS (SELECT v, w, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY ALL
), threes AS (SELECT u, v, w, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY ALL
), corpus AS (SELECT coalesce(sum(n), 0)::BIGINT AS train_tokens, count(*) AS n_distinct FROM ones
), chances AS (
    SELECT doc_id, held_out, train_tokens, coalesce(a.n, 0) AS n_w, b.n AS n_v, d.n AS n_uv,
           (n_w + 1) / (train_tokens + n_distinct + 1) AS p1,
           coalesce((coalesce(c.n, 0) + 8 * n_v ^ 0.8 * p1) / (n_v + 8 * n_v ^ 0.8), p1) AS p2,
           coalesce((coalesce(e.n, 0) + 8 * n_uv ^ 0.8 * p2) / (n_uv + 8 * n_uv ^ 0.8), p2) AS p3
    FROM corpus, tokens t
    LEFT JOIN ones a ON a.w = t.w
    LEFT JOIN ones b ON b.w = t.v
    LEFT JOIN twos c ON c.v = t.v AND c.w = t.w
    LEFT JOIN twos d ON d.v = t.u AND d.w = t.v
    LEFT JOIN threes e ON e.u = t.u AND e.v = t.v AND e.w = t.w
)
SELECT doc_id, held_out, count(*) AS n_tokens, count_if(n_w > 0)::BIGINT AS n_known, train_tokens,
       sum(log10(p1)) AS base_score, sum(log10(p3)) AS score, 10 ^ (-score / n_tokens) AS perplexity
FROM chances GROUP BY doc_id, held_out, train_tokens
"""

BENCHMARK_MATCHES = f"""
WITH postings AS (
    SELECT doc_id, term, count(*) AS tf
    FROM (SELECT doc_id, {_TERMS} AS term FROM documents) GROUP BY ALL
), lengths AS (SELECT doc_id, sum(tf) AS n FROM postings GROUP BY doc_id
), corpus AS (SELECT count(*) AS n_docs, sum(n) AS total FROM lengths
), weights AS (
    SELECT term, floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings, corpus GROUP BY term, n_docs
), norms AS (SELECT doc_id, 25 + 75 * n * n_docs // total AS m FROM lengths, corpus
), scores AS (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 8 * m)))::BIGINT AS score
    FROM (SELECT item_id, {_TERMS} AS term FROM benchmark)
    JOIN weights USING (term) JOIN postings USING (term) JOIN norms USING (doc_id)
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""
