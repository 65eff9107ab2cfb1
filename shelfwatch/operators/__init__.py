"""DataFrame-to-DataFrame transformations. Table writes are handled by ``shelfwatch.jobs``."""
