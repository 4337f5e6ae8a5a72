"""End-of-day market data on Spark: load vendor feeds into keyed Parquet tables,
keep catalogs current, derive previous closes, and report on coverage."""
