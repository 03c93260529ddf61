SELECT word, list(1) AS ones
FROM (SELECT unnest(words) AS word FROM ({{word_lists}}))
GROUP BY word
