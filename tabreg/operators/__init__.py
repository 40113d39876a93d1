"""Operators of the regression workflow, each a function over DataFrames."""
