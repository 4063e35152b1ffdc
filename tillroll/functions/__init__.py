"""Column expressions for the feeds' strings, amounts and timestamps. Each takes column names and returns a Column.

All use built-in Spark expressions, so no rows are serialized to Python. Expressions applied to every column of
every feed are parsed from SQL strings, which takes a single JVM call instead of one per operator.
"""
