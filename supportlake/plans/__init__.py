"""The support-analytics pipeline built from the general operators."""
