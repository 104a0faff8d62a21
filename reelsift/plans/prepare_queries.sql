-- Query rows: raw query as key; runs of spaces and newlines collapsed to one space.
SELECT request_id,
       query AS key,
       regexp_replace(query, '[ \n]+', ' ', 'g') AS text,
       submitted_at AS timestamp
FROM search_requests
