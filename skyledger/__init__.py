"""Flight operations and booking analytics on Spark DataFrames.

Cleans raw airline exports into typed tables, nests them into documents, reports on
punctuality, occupancy, market share, revenue and fleet use in either model, pages
through records and applies change feeds in bulk or as a stream.
"""
