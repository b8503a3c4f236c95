"""Column expressions: text cleaning, exact rounding, feed parsing, report labels."""
