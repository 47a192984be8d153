"""DataFrame transformations over a single long-format table that holds all series."""
