"""DataFrame -> DataFrame operators over bars, posts, sentiment and the panel."""
