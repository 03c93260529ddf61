-- The CSV lines that load under their feed's declared schema.
SELECT * FROM ({{judged_lines}}) WHERE valid
