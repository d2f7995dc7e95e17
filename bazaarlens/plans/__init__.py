"""Whole-study runs that write every result set of the analysis."""
