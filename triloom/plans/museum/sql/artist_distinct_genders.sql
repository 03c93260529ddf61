SELECT 'all' AS scope, gender FROM artists
UNION
SELECT 'indian', gender FROM artists WHERE nationality = 'Indian'
UNION
SELECT 'american_1990', gender FROM artists WHERE nationality = 'American' AND begin_date = 1990
