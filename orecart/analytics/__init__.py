"""Sales and customer reports built from staged users and orders, using the gold layer's business rules."""
