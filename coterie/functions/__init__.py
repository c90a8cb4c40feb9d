"""Row-level expressions: objective function formulas, line parsers and conversion helpers."""
