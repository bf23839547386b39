"""Table operators of the cohort pipeline, each a function of DataFrames."""
