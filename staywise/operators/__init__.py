"""General-purpose DataFrame operators that return exact results and handle skewed keys.

Column names starting with an underscore are reserved for intermediate values.
"""
