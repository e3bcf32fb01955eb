"""Reports and audits. Unless noted, inputs are silver DataFrames that may contain duplicates."""
