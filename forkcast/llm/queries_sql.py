"""Brute-force DuckDB implementations of the corpus reports that can be expressed in SQL."""

DOCUMENT_QUALITY_SQL = r"""
WITH texts AS (
    SELECT doc_id, source AS host, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
windows AS (
    SELECT doc_id, place, count(*) OVER (PARTITION BY doc_id, word, second, third) AS times
    FROM (
        SELECT doc_id, unnest(words) AS word, unnest(words[2:]) AS second,
            unnest(words[3:]) AS third, generate_subscripts(words, 1) AS place
        FROM texts)
    WHERE third IS NOT NULL),
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS repeated
    FROM (
        SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered
        FROM windows WHERE times > 1)
    GROUP BY doc_id),
lines AS (
    SELECT doc_id, count(*) AS n_lines, count(*) - count(DISTINCT line) AS duplicated
    FROM (SELECT doc_id, unnest(string_split(body, chr(10))) AS line FROM texts)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    GROUP BY doc_id),
measured AS (
    SELECT doc_id, host, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        coalesce(duplicated, 0) AS n_dup_lines,
        coalesce(repeated, 0) AS n_repeat_words,
        concat_ws(',',
            if(n_words < 50, 'too_short', NULL),
            if(100 * n_repeat_words > 50 * n_words, 'repeated_words', NULL),
            if(100 * n_symbols > 30 * n_words, 'symbols', NULL),
            if(100 * n_dup_lines > 50 * n_lines, 'repeated_lines', NULL)) AS failed_rules
    FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN lines USING (doc_id)),
hosts AS (
    SELECT host, count(*) AS n, count(*) FILTER (failed_rules <> '') AS failed
    FROM measured WHERE host IS NOT NULL GROUP BY host),
moments AS (
    SELECT *, avg(failed / n) OVER () AS mean, var_pop(failed / n) OVER () AS variance,
        avg(1 / n) OVER () AS inverse, avg(n) OVER () AS size
    FROM hosts),
rates AS (
    SELECT host, variance - mean * (1 - mean) * inverse AS excess,
        if(excess > 0, mean * (1 - mean) * (1 - inverse) / excess - 1, size) AS fitted,
        greatest(least(fitted, size), 2) AS strength,
        (failed + mean * strength) / (n + strength) AS host_rate
    FROM moments)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    failed_rules = '' AND coalesce(host_rate, 0) <= 0.5 AS kept,
    failed_rules, host, host_rate, coalesce(host_rate, 0) > 0.5 AS host_rejected
FROM measured LEFT JOIN rates USING (host)
"""

_LOWERCASE_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP_SQL = f"""
WITH texts AS (SELECT doc_id, {_LOWERCASE_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_LOWERCASE_WORDS_SQL} AS words, least(len(words), 13) AS size FROM benchmark),
wanted AS (
    SELECT item_id, size,
        unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM items WHERE size > 0),
ahead AS (
    SELECT doc_id, place, list(word) OVER thirteen AS words
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW thirteen AS (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)),
offered AS (
    SELECT doc_id, place, words[:size] AS phrase FROM ahead, (SELECT DISTINCT size FROM wanted)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS hit,
        list_sort(list_distinct(list(item_id::VARCHAR))) AS ids
    FROM (
        SELECT doc_id, item_id, unnest(range(place, place + size)) AS word
        FROM offered JOIN wanted USING (phrase))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""
