"""Entity resolution for customers, products and locations stored under multiple names or ids."""
