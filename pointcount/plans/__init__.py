"""DataFrame transformations that build the result tables from raw or cleaned records."""
