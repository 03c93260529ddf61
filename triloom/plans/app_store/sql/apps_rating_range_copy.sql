SELECT id, title, developer, rating, reviews_count FROM apps WHERE rating BETWEEN 4.0 AND 4.5
