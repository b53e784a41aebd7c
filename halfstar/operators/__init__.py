"""DataFrame transformations. Each assumes skewed data, where one key may hold a large share of all rows."""
