WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [l FOR l IN string_split(body, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place FROM (
        SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
               unnest([words[i:i + 2] FOR i IN range(1, len(words) - 1)]) AS run
        FROM texts
    )
    QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT word) AS repeated
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS word FROM windows)
    GROUP BY doc_id
), boilerplate AS (
    SELECT doc_id, line FROM (
        SELECT doc_id, source, md5(body) AS digest,
               lower(regexp_replace(unnest(lines), '[\x20\x09-\x0D]', '', 'g')) AS line
        FROM texts
    )
    QUALIFY count(DISTINCT digest) OVER (PARTITION BY source, line) > 10
), removals AS (
    SELECT doc_id, count(*) AS removed, sum(length(line)) AS lost FROM boilerplate GROUP BY doc_id
), counted AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(repeated, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
           coalesce(removed, 0) AS n_removed_lines, coalesce(1 - lost / word_chars, 1) AS share_left
    FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN removals USING (doc_id)
)
SELECT * EXCLUDE (n_removed_lines, share_left), NOT base_failed AND share_left >= 0.3 AS kept,
       n_removed_lines, share_left
FROM counted
