-- Newest result per key: largest offset within a partition, then latest timestamp across
-- partitions, ties to the larger partition.
WITH decoded AS (
    SELECT decode(key) AS key, partition, "offset", "timestamp", decode(value) AS value
    FROM result_messages
), per_partition AS (
    SELECT *, row_number() OVER (PARTITION BY key, partition ORDER BY "offset" DESC) AS rn
    FROM decoded
), newest AS (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY "timestamp" DESC, partition DESC) AS rk
    FROM per_partition
    WHERE rn = 1
)
SELECT key, from_json(value, '["VARCHAR"]') AS movies, partition, "offset"
FROM newest
WHERE rk = 1
