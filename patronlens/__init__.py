"""Customer behavior analytics over purchase lines and free-text reviews, on PySpark."""
