"""Column-expression builders: COPY text forms, value checks and converters."""
