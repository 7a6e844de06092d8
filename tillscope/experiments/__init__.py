"""A/B experiment planning, diagnostics and analysis."""
