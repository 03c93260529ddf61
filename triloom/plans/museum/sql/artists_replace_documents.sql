WITH newest AS (
    SELECT display_name, constituent_id
    FROM ({{delivered_artists}})
    QUALIFY row_number() OVER (
        PARTITION BY display_name ORDER BY written_at DESC, line_id DESC, position DESC
    ) = 1
),
replacements AS (
    SELECT min(doc_id) AS doc_id, display_name, newest.constituent_id, true AS replaced
    FROM artists
    JOIN newest USING (display_name)
    GROUP BY ALL
)
SELECT *, false AS replaced FROM artists ANTI JOIN replacements USING (doc_id)
UNION ALL BY NAME
SELECT * FROM replacements
