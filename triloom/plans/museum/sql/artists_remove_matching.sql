SELECT * FROM artists WHERE (nationality = 'American' AND end_date = 0) IS NOT TRUE
