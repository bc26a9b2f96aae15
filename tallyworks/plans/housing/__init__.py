"""Property sales: address filling and parsing, flag normalisation, deduplication and record linkage."""
