"""Checks and transforms: plain functions from DataFrames to lazy DataFrames."""
