"""DataFrame-to-DataFrame operators the QC plans are composed of."""
