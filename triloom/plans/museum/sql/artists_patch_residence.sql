WITH patches AS (
    SELECT display_name, residence
    FROM ({{delivered_artists}})
    WHERE residence IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY display_name ORDER BY written_at DESC, line_id DESC, position DESC
    ) = 1
)
SELECT * FROM artists LEFT JOIN patches USING (display_name)
