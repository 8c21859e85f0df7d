"""DataFrame-to-DataFrame operators of the pricing job."""
