"""Business rules expressed as DataFrame transformations. They do not modify stored tables."""
