"""Reports over the star schema, implemented as DataFrame transformations."""
