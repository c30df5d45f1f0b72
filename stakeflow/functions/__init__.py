"""Column expressions: id and name rules, exact decimal formatting, text cleaning."""
