SELECT doc_id, words FROM ({{word_lists}})
