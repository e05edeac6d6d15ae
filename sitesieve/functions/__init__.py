"""Column expressions for geometry types, text formats, distances, projections and grids."""
