"""Jobs that land source tables in the lake unchanged and record their lineage."""
