WITH writes AS (
    SELECT f[1] AS cno, f[2] AS cname, ints[3] AS credits, written_at
    FROM ({{valid_lines}})
    WHERE feed = 'catalog' AND f[1] IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY f[1], written_at ORDER BY line_id DESC) = 1
),
openings AS (
    SELECT * FROM writes
    WINDOW along AS (PARTITION BY cno ORDER BY written_at)
    QUALIFY row_number() OVER along = 1
        OR cname IS DISTINCT FROM lag(cname) OVER along
        OR credits IS DISTINCT FROM lag(credits) OVER along
)
SELECT
    cno, row_number() OVER along AS version, cname, credits,
    written_at AS valid_from, lead(written_at) OVER along AS valid_to
FROM openings
WINDOW along AS (PARTITION BY cno ORDER BY written_at)
