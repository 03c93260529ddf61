SELECT * EXCLUDE (wiki_qid, ulan) FROM artists WHERE nationality = 'American'
