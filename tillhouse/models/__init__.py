"""Models trained on warehouse data: regions, recommendations, repeat purchases, demand and categories."""
