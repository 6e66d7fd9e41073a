"""Predefined queries over a folder of Parquet tables. Each is a function of `(spark, folder)`.

The folder is never modified. A query that runs a job does so in a scratch warehouse initialized from the folder's
tables, and builds its result from what the job committed there.
"""
