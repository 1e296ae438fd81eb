"""Named jobs taking (spark, data_dir), one per query the package answers."""
