"""Jobs: operators wired to the raw tables and to written outputs.

Every job takes the Spark session and the folder holding the raw tables
(``loan_book``, ``holdout_feed``, ``status_updates``), reads only what it
needs, and returns a DataFrame.
"""
