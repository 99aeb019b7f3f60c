"""Jobs: read the tables of a data folder, run operators end to end, store results."""
