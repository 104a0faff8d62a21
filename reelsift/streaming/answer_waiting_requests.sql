-- Each request with the earliest answer to its query that isn't older than itself, or NULLs.
WITH answers AS (
    SELECT key, "timestamp", partition, "offset", from_json(decode(value), '["VARCHAR"]') AS movies
    FROM result_messages
    WHERE json_valid(decode(value)) AND json_type(decode(value)) = 'ARRAY'
      AND len(list_filter(CAST(decode(value) AS JSON[]), lambda x: json_type(x) NOT IN ('VARCHAR', 'NULL'))) = 0
), fitting AS (
    SELECT r.request_id, a.*, row_number() OVER (
        PARTITION BY r.request_id ORDER BY a."timestamp", a.partition, a."offset") AS place
    FROM search_requests r
    JOIN answers a ON a.key = encode(r.query) AND a."timestamp" >= r.submitted_at
)
SELECT r.request_id, r.query, f."timestamp" AS answered_at, f.movies
FROM search_requests r LEFT JOIN fitting f ON f.request_id = r.request_id AND f.place = 1
