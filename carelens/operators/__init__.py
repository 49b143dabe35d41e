"""Generic DataFrame -> DataFrame operators.

Each operator takes frames and column names and returns a lazy frame, so
they compose with ``DataFrame.transform`` and Catalyst sees one plan.
"""
