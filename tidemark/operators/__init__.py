"""DataFrame-to-DataFrame operators of the curation pipeline and its analyses."""
