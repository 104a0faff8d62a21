-- Searches per day, how many were answered, and the waits that half and 95% of those answered didn't exceed.
WITH answered AS (
    SELECT r.request_id, any_value(epoch_us(r.submitted_at)) AS asked_at,
           min(epoch_us(m."timestamp")) - any_value(epoch_us(r.submitted_at)) AS wait
    FROM search_requests r
    LEFT JOIN result_messages m ON m.key = encode(r.query) AND m."timestamp" >= r.submitted_at
    GROUP BY r.request_id
), days AS (
    SELECT DATE '1970-01-01' + CAST(asked_at // 86400000000 AS INTEGER) AS day, count(*) AS n_requests,
           count(wait) AS n_answered, list_sort(list(wait) FILTER (wait IS NOT NULL)) AS waits
    FROM answered GROUP BY ALL
)
SELECT day, n_requests, n_answered, waits[(50 * n_answered + 99) // 100] / 1e6 AS median_wait,
       waits[(95 * n_answered + 99) // 100] / 1e6 AS p95_wait
FROM days
