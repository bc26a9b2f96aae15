"""Movies: data cleaning and analysis of the factors correlated with gross revenue."""
