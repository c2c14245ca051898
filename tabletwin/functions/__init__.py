"""Row-level expressions.

Helpers that are applied to every column of wide tables return Spark SQL strings, because one parsed
expression is far cheaper to build from Python than a tree of ``Column`` calls.
"""
