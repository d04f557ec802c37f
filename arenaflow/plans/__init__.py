"""Jobs: each reads the pipeline tables of a data folder, does its work on Spark and returns a DataFrame."""
