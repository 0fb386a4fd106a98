WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS document, doc_id, coalesce(text, '') AS content,
        regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(content, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), runs AS (
    SELECT document, place, word = lag(word) OVER onward AS echo,
        word || ' ' || lead(word, 1) OVER onward || ' ' || lead(word, 2) OVER onward
            || ' ' || lead(word, 3) OVER onward || ' ' || lead(word, 4) OVER onward AS run
    FROM (SELECT document, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW onward AS (PARTITION BY document ORDER BY place)
), marked AS (
    SELECT document, echo, bool_or(repeated) OVER (PARTITION BY document ORDER BY place ROWS 4 PRECEDING) AS covered
    FROM (SELECT *, count(run) OVER (PARTITION BY document, run) > 1 AS repeated FROM runs)
), repeats AS (
    SELECT document, count(*) FILTER (covered) AS covered, count(*) FILTER (echo) AS echoes
    FROM marked GROUP BY document
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    NOT base_failed
        AND 100 * n_symbols <= 25 * n_words
        AND 100 * len(regexp_extract_all(content, '\p{Lu}{2,}')) <= 50 * n_words
        AND 100 * len(list_filter(words, lambda word: regexp_full_match(word, '[0-9][0-9.,]*'))) <= 60 * n_words
        AND 100 * n_dup_lines <= 50 * len(lines)
        AND 100 * echoes <= 35 * n_words
        AND word_chars BETWEEN 2 * n_words AND 20 * n_words AS kept
FROM texts LEFT JOIN repeats USING (document)
