"""Operators that transform DataFrames or fit models, without reading sources or writing outputs."""
