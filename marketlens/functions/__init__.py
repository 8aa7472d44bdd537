"""Column expressions that implement the business rules for dates, lateness, money, text and distance."""
