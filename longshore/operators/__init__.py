"""DataFrame transformations that prepare, route, audit and repair loads."""
