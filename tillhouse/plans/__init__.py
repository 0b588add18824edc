"""End-to-end jobs that write data: loading a warehouse, publishing it to a database, and exporting its reports."""
