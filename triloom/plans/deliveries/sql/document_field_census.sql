WITH docs AS ({{delivered_documents}}),
members AS (
    SELECT
        feed,
        key AS field_name,
        CASE
            WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type)
        END AS json_type
    FROM docs, json_each(doc)
    QUALIFY id = max(id) OVER (PARTITION BY line_id, position, key)
),
totals AS (SELECT feed, count(*) AS total FROM docs GROUP BY feed)
SELECT
    feed, field_name, json_type,
    count(*) AS doc_count,
    (total - sum(count(*)) OVER (PARTITION BY feed, field_name))::BIGINT AS absent_count
FROM members
JOIN totals USING (feed)
GROUP BY feed, field_name, json_type, total
