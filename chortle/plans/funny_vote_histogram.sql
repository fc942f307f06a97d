SELECT votes.funny AS funny, COUNT(*) AS n_reviews FROM reviews GROUP BY votes.funny
