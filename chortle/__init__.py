"""chortle: word trends, review classification and user-profile jobs on Spark.

Three families of jobs share one package:

* word trends over yearly 1-gram counts: rank terms, correlate the yearly
  counts of every pair of chosen terms and report the pairs that move
  together (or against each other) most;
* a funny-review classifier: label reviews by their votes, build a
  vocabulary from the funny ones, fit a word-presence Bernoulli naive Bayes
  model and score any review table with it;
* user profiles: friend-list exports, engagement points, friend-graph
  checks and upserts of freshly dumped records.

Every function takes and returns Spark DataFrames (or writes tables); the
caller owns the SparkSession.  Sub-packages:

``functions``  column expressions (tokenising, keys, statistics, JSON checks)
``sources``    table and text readers, dump validation, sinks
``operators``  DataFrame -> DataFrame building blocks
``plans``      end-to-end jobs over a folder of tables
``streaming``  Structured Streaming versions of the ingest and scoring jobs
"""

__version__ = "0.1.0"
