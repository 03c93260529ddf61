SELECT word, occurrences FROM ({{word_totals}})
