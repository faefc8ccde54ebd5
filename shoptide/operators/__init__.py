"""DataFrame operators of the warehouse layers."""
