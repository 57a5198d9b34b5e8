"""Column expressions: lenient parsing, canonical names and calendar fields.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never call back into Python.
"""
