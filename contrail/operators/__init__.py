"""Table-level building blocks that know nothing about flights or weather."""
