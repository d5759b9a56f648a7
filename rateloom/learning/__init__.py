"""Statistical models fitted to rates and provider calls."""
