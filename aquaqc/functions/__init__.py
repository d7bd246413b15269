"""Column-to-Column building blocks: NULL logic, id dates and the QC rules."""
