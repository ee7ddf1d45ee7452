"""DataFrame-in, DataFrame-out operators over the user table and its load batches."""
