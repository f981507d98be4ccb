"""Published queries: each function takes ``(spark, root)``, where ``root`` is the
folder holding the raw source files, and returns a DataFrame."""
