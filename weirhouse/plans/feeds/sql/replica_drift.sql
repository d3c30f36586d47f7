-- uses: account_replica_stream, account_upsert_stream
SELECT
    openid,
    sum(copies)::BIGINT AS replica_rows,
    sum(keyed)::BIGINT AS keyed_rows,
    sum(matching)::BIGINT AS matching_rows,
    replica_rows - matching_rows AS stale_rows
FROM (
    SELECT openid, copies, 0 AS keyed, 0 AS matching FROM account_replica_stream
    UNION ALL SELECT openid, 0, 1, 0 FROM account_upsert_stream
    UNION ALL SELECT openid, 0, 0, copies FROM account_replica_stream NATURAL JOIN account_upsert_stream
)
WHERE openid != 'nil'
GROUP BY openid
HAVING NOT (replica_rows = keyed_rows AND keyed_rows = matching_rows)
