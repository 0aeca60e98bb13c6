"""DataFrame-to-DataFrame steps. Column names are parameters throughout."""
