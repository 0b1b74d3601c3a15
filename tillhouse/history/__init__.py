"""Change history for transactions, products and reported metrics."""
