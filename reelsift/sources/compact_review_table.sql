-- Stored reviews without copies: rows that agree in all fields but the id, NULLs included, are one.
SELECT min(id) AS id, critic, publication, state, review, date, grade, movie, count(*) AS n_copies
FROM review_store
GROUP BY critic, publication, state, review, date, grade, movie
