"""DataFrame transformations that define each warehouse layer. ``plans`` writes the results."""
