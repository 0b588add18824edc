"""Transform raw records into dimension rows and order lines without modifying stored tables."""
