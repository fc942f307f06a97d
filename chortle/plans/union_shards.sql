SELECT shard, line FROM ngram_lines WHERE shard IN ('q', 'r', 's', 't')
