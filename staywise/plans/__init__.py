"""DataFrame plans for the analyses, grouped by subject area. None of them writes persistent output."""
