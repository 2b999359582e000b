"""DataFrame-to-DataFrame operators. Inputs are record views (see sources.tables)."""
