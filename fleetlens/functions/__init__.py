"""Column-level functions: decoding, encoding, rules, draws and time helpers.

Everything here builds built-in Spark expressions, so it stays inside
whole-stage code generation; no Python runs per row.
"""
