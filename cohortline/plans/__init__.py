"""The study's jobs, each a function of DataFrames plus a (spark, folder) entry."""
