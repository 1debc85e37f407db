"""DataFrame operators: profiling, quality, statistics, encoding and modelling.

Operators take DataFrames and column names and return lazy DataFrames; only
bounded summaries (a few numbers per column or per test) ever reach the driver.
"""
