"""DataFrame transformations for cleaning, reporting, validation and auditing."""
