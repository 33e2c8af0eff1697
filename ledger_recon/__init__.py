"""PySpark library that reconciles payment gateway logs against a double-entry ledger.

Every operator is a function from DataFrames to a DataFrame, built from Spark's
own relational operators so that Catalyst plans, prunes and distributes it.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
