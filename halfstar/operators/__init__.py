"""Reusable DataFrame operators: joins with checked broadcasts, histograms,
correlation and trend statistics, normality tests and seeded sampling."""
