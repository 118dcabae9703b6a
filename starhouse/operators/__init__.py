"""DataFrame transformations for the warehouse, and the skew-resistant utilities they share."""
