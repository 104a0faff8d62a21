-- The whole review table.
SELECT id, critic, publication, state, review, date, grade, movie
FROM review_store
