"""Data quality: table certification, rejection analysis, feed monitoring and fault injection."""
