WITH lines AS ({{judged_lines}}),
headers AS (
    SELECT feed, line, f AS header
    FROM lines
    WHERE line_no = 1
    QUALIFY line_id = min(line_id) OVER (PARTITION BY feed)
),
columns AS (
    SELECT
        feed, len(header) AS width,
        generate_subscripts(header, 1)::INT AS position, unnest(header) AS column_name
    FROM headers
    WHERE line <> ''
),
cells AS (
    SELECT
        columns.*, f[position] AS text, ints[position] AS as_int, decimals[position] AS as_decimal
    FROM columns
    LEFT JOIN lines ON lines.feed = columns.feed AND NOT skipped AND len(f) = width
)
SELECT
    feed,
    position,
    column_name,
    CASE count(text)
        WHEN 0 THEN 'string'
        WHEN count(as_int) THEN 'bigint'
        WHEN count(as_decimal) THEN 'double'
        WHEN count(try_cast(text AS DATE)) FILTER (
            regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND text NOT LIKE '0000%'
        ) THEN 'date'
        ELSE 'string'
    END AS inferred_type,
    count(text) AS filled_rows
FROM cells
GROUP BY feed, position, column_name
