"""Reports on users, products and traffic, computed from archived events."""
