"""DataFrame -> DataFrame transformations, one module per planning domain."""
