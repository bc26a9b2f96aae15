"""Domain-agnostic DataFrame transformations.

Every operator assumes the data may be skewed, with a single hot key holding a large share of the rows. Its
docstring explains how that key is distributed across tasks and what limits the size of any collected data.
Column names that start with an underscore are reserved for temporary columns.
"""
