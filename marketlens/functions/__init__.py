"""Column expressions shared by the operators: labels, text clean-up, hashing and ids."""
