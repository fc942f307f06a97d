"""End-to-end jobs over a folder of tables.

Every public function here takes ``(spark, tables_dir)``, reads the tables it
needs from that folder and returns a DataFrame.  Jobs that must store results
(reports, models, quarantines, refreshed tables) write them to a fresh folder
below the session's shared checkpoint folder and return what they wrote.
"""
