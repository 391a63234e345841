"""Text models that are trained with aggregations and store their parameters in a table."""
