"""Column expressions shared by every job: parsing, rounding, text normal forms, codes and grades."""
