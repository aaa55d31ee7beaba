"""Product relationship mining: market basket analysis, co-purchase centrality and stock code grouping."""
