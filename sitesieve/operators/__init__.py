"""Spatial, graph and ordering operators. They take and return DataFrames and do not depend on table names."""
