"""DataFrame transformations and the small models that they fit."""
