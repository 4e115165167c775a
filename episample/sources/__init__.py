"""Readers and writers for tables, id lists, count matrices, FASTA and flat records."""
