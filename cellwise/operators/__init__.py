"""DataFrame operators: spatial joins, coverage, clustering, words and series."""
