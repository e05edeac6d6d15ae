"""Readers and writers: input tables, layers, shapefiles, stored tables and CSV exports."""
