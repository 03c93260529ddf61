WITH places AS (
    SELECT *, unnest(generate_series(1, greatest(len(artist), len(constituent_ids)))) AS place
    FROM artworks
),
credits AS (
    SELECT
        doc_id, place::INT AS position,
        constituent_ids[place] AS constituent_id, artist[place] AS credited_name
    FROM places
)
SELECT
    *,
    CASE
        WHEN constituent_id IS NULL THEN 'no_id'
        WHEN constituent_id IN (SELECT constituent_id FROM artists) THEN 'name_differs'
        ELSE 'unknown_id'
    END AS problem
FROM credits
ANTI JOIN artists
    ON artists.constituent_id = credits.constituent_id AND display_name = credited_name
