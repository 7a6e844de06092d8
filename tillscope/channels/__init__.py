"""Marketing channel cost, revenue and attribution analyses."""
