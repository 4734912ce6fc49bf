"""Time series by location and country.

Rows are first aggregated to one per series and day, with partial aggregation before the shuffle.
Each window partition is therefore bounded by the number of days, regardless of data skew.
"""
