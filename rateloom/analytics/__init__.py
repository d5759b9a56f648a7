"""Market analytics over the raw rate table."""
