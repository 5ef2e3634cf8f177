"""Jobs over stored tables: each takes a Spark session and the folder holding the tables,
reads what it needs with declared schemas and returns a DataFrame."""
