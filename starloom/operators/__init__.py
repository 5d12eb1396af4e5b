"""Generic DataFrame operators that are independent of the usage model and take column names as arguments."""
