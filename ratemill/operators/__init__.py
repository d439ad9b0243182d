"""DataFrame-to-DataFrame transformations.

The number of versions per rate, requests per feed and feeds per pair is unbounded, so these are only
aggregated by operations that reduce hot keys before the shuffle. Window functions and list aggregations run
on the reduced data, which is bounded by the calendar: a series has at most 366 current rates per year.
"""
