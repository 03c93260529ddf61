SELECT *
FROM artists
WHERE display_name IN ('Velmira Oskandry', 'Dorvan Thessowick', 'Unidentified maker')
