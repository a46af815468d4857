"""Data lake layers and the batch jobs that move data between them."""
