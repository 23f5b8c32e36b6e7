"""Models trained across all units, using DataFrames for features and MLlib for fitting."""
