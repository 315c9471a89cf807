"""DataFrame transformations that turn raw records into report tables."""
