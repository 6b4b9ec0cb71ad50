"""Platform cost reporting for compute warehouses, queries and AI services."""
