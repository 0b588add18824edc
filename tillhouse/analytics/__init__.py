"""Analyses beyond the standard reports: trends, products, customers, baskets and bounded-memory estimates."""
