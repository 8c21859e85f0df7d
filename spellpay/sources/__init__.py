"""Reading raw inputs and writing result tables."""
