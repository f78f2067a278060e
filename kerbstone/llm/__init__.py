"""Operators that prepare text corpora for training language models.

Each module holds one operator with its general interface and the job that runs
it over a folder of source tables. Texts are processed whole, a few rows at a
time, inside tasks; everything that grows with the corpus stays in Spark.
"""
