WITH texts AS (
    SELECT row_number() OVER () AS entry, doc_id, coalesce(text, '') AS text FROM documents
), split AS MATERIALIZED (
    SELECT entry, doc_id, text,
        regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(text, chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]')) AS lines
    FROM texts
), placed AS (
    SELECT entry, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT entry, place, list(word) OVER (
        PARTITION BY entry ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING
    ) AS passage
    FROM placed
), repeated AS (
    SELECT entry, place FROM windows WHERE len(passage) = 8
    QUALIFY count(*) OVER (PARTITION BY entry, passage) > 1
), covered AS (
    SELECT entry, count(DISTINCT place + shift) AS n
    FROM repeated, range(8) AS shifts(shift) GROUP BY entry
), counts AS (
    SELECT doc_id,
        len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(covered.n, 0) AS n_repeat_words,
        len(lines) AS n_lines,
        len(list_filter(lines, lambda l: regexp_matches(l, '^\s*[-*•‣◦]'))) AS bullets,
        len(list_filter(lines, lambda l: regexp_matches(l, '(\.\.\.|…)\s*$'))) AS ellipses,
        len(list_filter(words, lambda w: regexp_matches(w, '\pL'))) AS lettered,
        len(list_filter(
            words, lambda w: regexp_matches(w, '\p{Lu}') AND NOT regexp_matches(w, '\p{Ll}')
        )) AS capitals,
        len(list_filter(list_zip(words, words[2:]), lambda pair: pair[1] = pair[2])) AS stutters,
        len(regexp_extract_all(text, '\x{FFFD}')) AS damaged
    FROM split LEFT JOIN covered USING (entry)
), failures AS (
    SELECT *, [
        n_words < 20,
        100 * n_repeat_words > 30 * n_words,
        5 * n_symbols > n_words,
        2 * capitals > n_words,
        10 * stutters > 3 * n_words,
        100 * damaged > word_chars,
        5 * lettered < 4 * n_words,
        word_chars < 3 * n_words OR word_chars > 10 * n_words,
        10 * n_dup_lines > 3 * n_lines,
        10 * bullets > 9 * n_lines,
        10 * ellipses > 3 * n_lines
    ]::INT[] AS fails
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    list_sum(fails[:2]) > 0 AS base_failed,
    list_sum(fails[:6]) = 0 AND list_sum(fails[7:]) <= 1 AS kept,
    list_sum(list_transform(fails, lambda failed, n: failed << (n - 1)))::BIGINT AS failure_bits
FROM failures
