"""Data mining on tags and company credits: frequent itemsets, competitors and graph analysis."""
