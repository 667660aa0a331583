"""Column expressions that parse scraped text into typed values.

All use built-in Spark expressions. Invalid input yields null, never an error, NaN or infinity.
"""
