WITH enrolments AS (SELECT DISTINCT sid, cno FROM class_rows)
SELECT
    own.cno,
    row_number() OVER (PARTITION BY own.cno ORDER BY count(*) DESC, other.cno)::INT AS position,
    other.cno AS other_cno,
    count(*) AS shared_students
FROM enrolments own
JOIN enrolments other ON own.sid = other.sid AND own.cno <> other.cno
GROUP BY own.cno, other.cno
QUALIFY position <= 5
