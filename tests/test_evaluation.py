"""Share of held-out reviews whose movie is found, recomputed with plain loops."""

import hashlib
import re

import numpy as np
from reelsift.plans import table_jobs


def unit_vector(text, weights):
    vector = np.zeros(384)
    for token in re.findall(r"[^\W_]+", text.lower()):
        code = hashlib.md5(token.encode()).hexdigest()
        vector[int(code[:8], 16) % 384] += 1 - 2 * (int(code[8], 16) % 2)
    vector = weights @ vector
    return vector / (np.linalg.norm(vector) or 1)


def share_found(pairs, reviews, weights):
    reviews = [r for r in reviews if r.review is not None]
    corpus = np.array([unit_vector(r.review, weights) for r in reviews])
    found = []
    for pair in pairs:
        if pair.review and pair.movie:
            scores = np.round(corpus @ unit_vector(re.sub("[ \n]+", " ", pair.review), weights), 6)
            best = sorted(range(len(reviews)), key=lambda i: (
                -scores[i], reviews[i].movie is not None, reviews[i].movie or "", reviews[i].id))[:10]
            found.append(pair.movie in {reviews[i].movie for i in best})
    return len(found), sum(found)


def test_shares_follow_from_the_weights(spark, small_dir):
    row = table_jobs.search_quality(spark, small_dir).first()
    pairs, reviews = (spark.read.parquet(f"{small_dir}/{t}.parquet").collect() for t in ("held_out_reviews", "review_store"))
    n, found = share_found(pairs, reviews, np.reshape(row["weights"], (384, 384)))
    assert (row.n_pairs, row.recall_after) == (n, found / n) and 0 <= row.recall_before <= 1
