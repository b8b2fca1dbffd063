"""End-to-end jobs. Each takes DataFrames as input and writes its results and a report to one directory."""
