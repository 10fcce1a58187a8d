"""DataFrame-to-DataFrame analytics: no clock, no table names, no writes.

Operators build lazy plans.
"""
