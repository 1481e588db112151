WITH keys AS (
    SELECT msg_key, arg_max(msg_value IS NOT NULL, msg_id) AS live, count(*) AS n
    FROM published_messages GROUP BY ALL
), expected AS (
    SELECT hotel_id || '/' || date_text AS msg_key
    FROM hotels, (SELECT DISTINCT substr(msg_key, instr(msg_key, '/') + 1) AS date_text
                  FROM keys WHERE contains(msg_key, '/'))
)
SELECT msg_key, 'never_published' AS problem, 0::BIGINT AS n_messages
FROM expected ANTI JOIN keys USING (msg_key)
UNION ALL SELECT msg_key, 'deleted', n FROM keys SEMI JOIN expected USING (msg_key) WHERE NOT live
UNION ALL SELECT msg_key, 'unexpected', n FROM keys ANTI JOIN expected USING (msg_key) WHERE live
