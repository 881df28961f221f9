"""Scalar and aggregate ``Column`` expressions that use only Spark's built-in functions."""
