"""DataFrame transformations that implement the library's business logic."""
