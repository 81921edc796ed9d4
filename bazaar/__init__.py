"""Spark analytics for marketplace order data.

The package loads typed order-domain feeds, cleans and models them into a
one-row-per-order report, computes sliceable business metrics, validates
tables with declarative checks and reports pipeline health.  Every operator
is a function from DataFrames to a DataFrame, so Catalyst plans each job as a
whole; I/O happens only in :mod:`bazaar.sources` and :mod:`bazaar.plans`.
"""

__all__ = ["schemas"]
