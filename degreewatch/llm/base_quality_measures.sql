WITH split AS (
    SELECT doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]') AS symbols,
           regexp_extract_all(coalesce(text, ''), '[^\n]*[^\x20\x09-\x0D][^\n]*') AS lines
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM split
), windows AS (
    SELECT *, word || ' ' || lead(word) OVER own || ' ' || lead(word, 2) OVER own AS passage
    FROM words
    WINDOW own AS (PARTITION BY doc_id ORDER BY position)
), counted AS (
    SELECT *, count(passage) OVER (PARTITION BY doc_id, passage) > 1 AS repeats FROM windows
), judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY position ROWS 2 PRECEDING) AS again
    FROM counted
), totals AS (
    SELECT doc_id, sum(length(word))::BIGINT AS characters, count(*) FILTER (again) AS repeated
    FROM judged
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(characters, 0) AS word_chars,
       len(symbols) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN totals USING (doc_id)
