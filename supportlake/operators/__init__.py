"""General DataFrame operators: linkage, ranking, band joins, graphs, sketches, checks."""
