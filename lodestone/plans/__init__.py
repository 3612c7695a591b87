"""Named jobs (spark, data_dir) -> DataFrame over the project tables, grouped by area."""
