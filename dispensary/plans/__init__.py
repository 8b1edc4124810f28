"""Analytic queries, reports, dashboard extracts and audits over staged tables.

Plans are plain functions from DataFrames to DataFrames; none triggers an
action.  Dimension tables (stores, products) are joined after the fact table
has been aggregated to the dimension's key wherever the result allows, so the
shuffle carries one row per key instead of one per sale.
"""
