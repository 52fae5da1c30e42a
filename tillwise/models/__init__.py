"""Machine learning models for customer segments, repeat purchases and product categories."""
