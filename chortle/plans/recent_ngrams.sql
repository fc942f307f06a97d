SELECT term, year, match_count, volume_count FROM ngram_counts WHERE year > 1980
