-- Searchable reviews: every stored review whose text is not NULL.
SELECT id, review, movie
FROM review_store
WHERE review IS NOT NULL
