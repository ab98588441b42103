"""Column expressions: dates, money, transaction measures and CSV cells."""
