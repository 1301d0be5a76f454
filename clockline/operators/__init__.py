"""Table operators: each takes DataFrames and returns a lazy DataFrame.

cleaning      raw feed -> event table (normalize, clock seconds, forward fill, play order)
conform       older store tables -> current event-table schema; union of store tables
outcomes      regulation filter, period ends, shot attempts, buckets, margin swing
summaries     bucket statistics, totals and the report table
analysis      sweep, heaves, histograms, distributions, tests, least squares, bootstrap
catalog       game listing -> catalog, pending, fetchable and capped games, status
quality       repeats, conflicting keys, bad rows, late arrivals, null profile, listing anomalies
ordering      ordering of small aggregated results
"""
