"""Used-car market prices: search planning, search results and offer analysis."""
