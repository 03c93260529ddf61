SELECT doc_id, artist, title, classification
FROM artworks
WHERE list_has_all(artist, ['Velmira Oskandry', 'Dorvan Thessowick'])
