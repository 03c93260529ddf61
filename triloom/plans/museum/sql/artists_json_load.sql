SELECT * EXCLUDE (written_at) FROM ({{delivered_artists}})
