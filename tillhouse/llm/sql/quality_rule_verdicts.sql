WITH parts AS MATERIALIZED (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS start, unnest([words[i:i + 4] FOR i IN range(1, len(words) - 3)]) AS phrase
    FROM parts
), repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS covered
    FROM (SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1), range(5) AS steps(step)
    GROUP BY doc_id
), measured AS (
    SELECT *, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(covered, 0) AS n_repeat_words
    FROM parts LEFT JOIN repeats USING (doc_id)
), ledger AS (
    SELECT *, (n_words < 10)::BIGINT
        + 2 * (100 * n_repeat_words > 20 * n_words)::INT
        + 4 * (100 * n_dup_lines > 30 * len(lines))::INT
        + 8 * (100 * n_symbols > 10 * n_words)::INT
        + 16 * (word_chars NOT BETWEEN 2 * n_words AND 12 * n_words)::INT
        + 32 * (100 * len(regexp_extract_all(body, '\p{Lu}')) > 40 * word_chars)::INT
        + 64 * (100 * len(regexp_extract_all(body, '[^\p{L}\p{M}\x20\x09-\x0D]')) > 40 * word_chars)::INT
        + 128 * (100 * len([1 FOR line IN lines IF regexp_matches(line, '^ *[-*•] ')]) > 90 * len(lines))::INT
        + 256 * (100 * len([1 FOR line IN lines IF regexp_matches(line, '(\.\.\.|…) *$')]) > 30 * len(lines))::INT AS failures
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    failures % 4 > 0 AS base_failed, failures = 0 AS kept, failures, 2 AS policy_version
FROM ledger
