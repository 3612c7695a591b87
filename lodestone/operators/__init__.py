"""Set-at-a-time operators: cells, keyed upserts, spatial join, graphs, tables and ordered positions."""
