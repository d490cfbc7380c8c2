"""Jobs over a data folder: each reads the stage tables it needs and returns a DataFrame."""
