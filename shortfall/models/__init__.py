"""Statistical models of cuts. Like operators, they take and return DataFrames."""
