"""Named jobs over a folder of tables, and partitioning helpers for skewed keys."""
