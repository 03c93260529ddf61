SELECT
    count(*) AS all_artists,
    count(*) FILTER (gender = 'Male') AS male_artists,
    count(*) FILTER (gender = 'Female') AS female_artists
FROM artists
