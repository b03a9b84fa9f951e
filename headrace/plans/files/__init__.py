"""Remote files, stages and directory listings."""
