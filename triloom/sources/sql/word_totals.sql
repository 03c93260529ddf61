-- How often each word occurs in the documents.
SELECT word, count(*) AS occurrences
FROM (SELECT unnest(words) AS word FROM ({{word_lists}}))
GROUP BY word
