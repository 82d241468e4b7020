"""DataFrame-in, DataFrame-out jobs. Each function takes curated or raw tables as
DataFrames and returns a lazy DataFrame; nothing is collected to the driver."""
