"""The customer, product and category graph, and the algorithms that run on it."""
