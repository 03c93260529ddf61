WITH marked AS (
    SELECT
        sid,
        (grade IN ('A', 'A-')) IS TRUE AS is_top,
        count(*) FILTER (NOT is_top) OVER (PARTITION BY sid ORDER BY row_no) AS breaks_so_far
    FROM class_rows
),
runs AS (
    SELECT sid, count(*) AS size, count(*) FILTER (is_top) AS run
    FROM marked
    GROUP BY sid, breaks_so_far
)
SELECT sid, sum(size)::BIGINT AS records, max(run) AS longest_run FROM runs GROUP BY sid
