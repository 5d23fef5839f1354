"""DataFrame transformations that implement the business rules. They perform no I/O themselves."""
