"""Attention curves on Spark.

Turns a year of hourly page-view dumps into ordered count series per page,
rolls them up to monthly curves, keeps the pages with sustained attention and
clusters their curves with k-means under Euclidean or dynamic-time-warping
distance.  Every step is a DataFrame job; see the README for the map.
"""

__all__ = ["KEY"]

# The key of every series: the project (wiki and sub-project) and the page title.
KEY = ["project", "page"]
