"""DuckDB reference queries for the entry points whose results can be expressed in SQL."""

from starloom.llm.quality import STOP_WORDS

QUALITY_VERDICTS = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda l: regexp_matches(l, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, position, array_agg(word) OVER five AS words
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM split)
    WINDOW five AS (PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
), repeats AS (
    SELECT doc_id, count(DISTINCT position + step) AS n_repeat_words
    FROM (SELECT * FROM windows WHERE len(words) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, words) > 1),
         range(5) AS steps(step)
    GROUP BY doc_id
), counts AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words,
           len(list_filter(words, lambda w: lower(trim(w, '.,;:!?"''()')) IN {tuple(sorted(STOP_WORDS))})) AS n_stop,
           len(lines) AS n_lines,
           len(list_filter(lines, lambda l: regexp_matches(l, '^[\x20\x09-\x0D]*[•‣◦*-]'))) AS n_bullets,
           len(list_filter(lines, lambda l: regexp_matches(l, '(\.\.\.|…)[\x20\x09-\x0D]*$'))) AS n_ellipses
    FROM split LEFT JOIN repeats USING (doc_id)
), judged AS (
    SELECT *, concat_ws(',',
        CASE WHEN n_words < 10 THEN 'too_short' END,
        CASE WHEN 100 * n_repeat_words > 20 * n_words THEN 'repeated_passages' END,
        CASE WHEN word_chars NOT BETWEEN 2.5 * n_words AND 12 * n_words THEN 'word_length' END,
        CASE WHEN 5 * n_symbols > n_words THEN 'symbols' END,
        CASE WHEN 25 * (n_stop + 1) < n_words THEN 'few_stop_words' END,
        CASE WHEN 2 * n_dup_lines > n_lines THEN 'repeated_lines' END,
        CASE WHEN 10 * n_bullets > 9 * n_lines THEN 'bullet_lines' END,
        CASE WHEN 10 * n_ellipses > 3 * n_lines THEN 'ellipsis_lines' END) AS failed_rules
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed, failed_rules = '' AS kept, failed_rules
FROM judged
"""
