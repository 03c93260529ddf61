SELECT ids.sid, documents.sid IS NOT NULL AS found, fname, lname, dob, status
FROM (SELECT DISTINCT sid FROM class_rows WHERE sid IS NOT NULL) ids
LEFT JOIN ({{latest_students}}) documents ON documents.sid = ids.sid
