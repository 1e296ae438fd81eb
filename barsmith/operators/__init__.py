"""DataFrame-to-DataFrame operators: bars, running bars, gaps, closing-clock bars, bar-table upkeep, reports."""
