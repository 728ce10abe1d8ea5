"""DuckDB reference queries for the corpus jobs that can be expressed in SQL. Tests compare job output against them."""

EXACT_DUPLICATES_SQL = r"""
WITH tidy AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = min(doc_id) OVER equal AS kept, sha256(text) AS text_sha256
FROM tidy WINDOW equal AS (PARTITION BY text)
"""

RULE_VERDICTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_replace(lower(source), '^(\w+://)?(www\.)?([^/]*).*', '\3') AS host,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           [l FOR l IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines,
           len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM places
), repeated AS (
    SELECT doc_id, place FROM windows WHERE len(five) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(5) AS steps(step) GROUP BY doc_id
), checked AS (
    SELECT doc_id, host, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
           n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
           n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
           base_failed OR n_symbols > 0.1 * n_words OR n_dup_lines > 0.75 * len(lines) AS rule_failed
    FROM texts LEFT JOIN covered USING (doc_id)
), hosts AS (
    SELECT host, count(*) AS n, count_if(rule_failed) AS failures FROM checked WHERE host IS NOT NULL GROUP BY host
), prior AS (
    SELECT avg(failures / n) AS mean,
           (var_samp(failures / n) / (mean * (1 - mean)) - avg(1 / n)) / (1 - avg(1 / n)) AS correlation,
           greatest(2, 1 / greatest(correlation, 1 / 1001) - 1) AS strength
    FROM hosts
), rates AS (
    SELECT host, (failures + mean * strength) / (n + strength) AS host_failure_rate FROM hosts, prior
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT rule_failed AND coalesce(host_failure_rate <= 0.5, true) AS kept, rule_failed, host_failure_rate
FROM checked LEFT JOIN rates USING (host)
"""

RANKED_DOCUMENTS_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, * FROM (SELECT DISTINCT item_id AS id, text FROM benchmark)
    UNION ALL SELECT false, doc_id, text FROM documents
), counts AS (
    SELECT is_item, id, term, count(*) AS times
    FROM (
        SELECT is_item, id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
        )) AS term
        FROM texts
    ) GROUP BY ALL
), postings AS (
    SELECT id AS doc_id, term, times AS tf, count(*) OVER (PARTITION BY term) AS df,
           sum(times) OVER (PARTITION BY id) AS length
    FROM counts WHERE NOT is_item
), corpus AS (
    SELECT count(DISTINCT doc_id) AS n_documents, sum(tf) AS n_terms FROM postings
), scores AS (
    SELECT asked.id AS item_id, doc_id, sum(
        asked.times * floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * tf // (1000 * tf + 8 * (25 + 75 * length * n_documents // n_terms)))
    )::BIGINT AS score
    FROM counts asked JOIN postings USING (term), corpus WHERE asked.is_item GROUP BY asked.id, doc_id
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""
