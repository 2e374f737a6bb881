"""DataFrame operators: lazy transforms, DataFrame in and DataFrame out."""
