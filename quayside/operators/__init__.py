"""DataFrame-to-DataFrame transformations. Operators do not write data; that is left to plans."""
