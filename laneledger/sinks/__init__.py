"""Writers for outputs overwritten on each run and for incrementally loaded tables."""
