-- The rows of the table "typed" whose text dob is a usable date, with that date in its place.
WITH pieces AS (
    SELECT
        *,
        string_split(dob, '-') AS dashed,
        string_split(dob, '/') AS slashed,
        list_position(
            [contains(strftime(make_date(2000, m, 1), '%b'), dashed[1]) FOR m IN range(1, 13)], true
        ) AS named_month
    FROM typed
),
ordered AS (
    SELECT
        * EXCLUDE (dashed, slashed, named_month),
        CASE
            WHEN len(dashed) <> 3 THEN [slashed[3], slashed[1], slashed[2]]
            WHEN regexp_matches(dashed[1], '[0-9]') THEN dashed
            ELSE [dashed[3], named_month::VARCHAR, dashed[2]]
        END AS ymd
    FROM pieces
),
dated AS (
    SELECT * EXCLUDE (ymd) REPLACE (try_cast(array_to_string(ymd, '-') AS DATE) AS dob)
    FROM ordered
    WHERE regexp_full_match(ymd[1], '[0-9]{4}') AND ymd[1] <> '0000'
        AND regexp_full_match(ymd[2], '[0-9]{1,2}') AND regexp_full_match(ymd[3], '[0-9]{1,2}')
)
SELECT * FROM dated WHERE dob IS NOT NULL
