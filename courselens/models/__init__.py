"""Statistical models fitted to the grades and surveys."""
