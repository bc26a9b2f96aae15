"""Data quality profiling of raw tables from several domains, before any cleaning."""
