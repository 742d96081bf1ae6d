"""Entry points for running each job and report on a folder of raw feeds.

Each function takes a SparkSession and the input folder and returns a DataFrame. Functions that wrap
a job run it end to end against an empty scratch target and return the stored output, so they can be
used to dry-run new input without modifying a real target.
"""
