"""Common drill-down queries on orders, products, sellers, geography and time periods.

Each takes a SparkSession and a data directory, and is small enough to copy and adapt.
"""
