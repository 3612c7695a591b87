"""Readers: landed lines, posts, files, JDBC, shapefiles, table streams and generators."""
