"""DataFrame transformations for customer, product and review analytics."""
