"""DataFrame -> DataFrame operators, grouped by stage of the order analysis."""
