"""DataFrame -> DataFrame transformations of the quality flow."""
