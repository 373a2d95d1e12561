"""KPI views, reports and dashboard pages. Each takes a ``Star`` and returns a DataFrame.

Rankings and shares use window functions over aggregated rows. The number of these rows is bounded
by the calendar and dimension cardinality and does not grow with the fact table.
"""
