"""Reports and analyses. Each takes a ``Star`` and returns a DataFrame."""
