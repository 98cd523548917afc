"""Reading delivered inputs and the stored warehouse."""
