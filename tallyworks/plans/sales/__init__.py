"""Pipelines for monthly retail order exports: merging, cleaning, revenue reporting and market basket analysis."""
