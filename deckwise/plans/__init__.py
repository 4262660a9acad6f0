"""Built-in reports over a dataset directory; each is a function of ``(spark, data_dir)``.

Reports that persist output write it to a scratch location and return the data read back from it;
use :mod:`deckwise.jobs` to choose the destination. Most reports have a matching ``*_SQL`` constant
with an equivalent DuckDB query, and the tests compare the two results.
"""
