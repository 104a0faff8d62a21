-- Each request with the first result whose decoded key equals its raw query: smallest offset
-- within a partition, then earliest timestamp across partitions, ties to the smaller partition.
WITH decoded AS (
    SELECT decode(key) AS key, partition, "offset", "timestamp", decode(value) AS value
    FROM result_messages
), per_partition AS (
    SELECT *, row_number() OVER (PARTITION BY key, partition ORDER BY "offset") AS rn
    FROM decoded
), firsts AS (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY "timestamp", partition) AS rk
    FROM per_partition
    WHERE rn = 1
)
SELECT r.request_id, r.query, from_json(f.value, '["VARCHAR"]') AS movies
FROM search_requests r
LEFT JOIN firsts f ON f.key = r.query AND f.rk = 1
