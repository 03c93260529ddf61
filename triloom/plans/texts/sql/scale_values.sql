SELECT row_no, credits, try_cast(credits::HUGEINT * 10 AS BIGINT) AS scaled FROM class_rows
