"""Business reports over current sales: revenue, margin, customers and baskets."""
