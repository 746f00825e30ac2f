"""Exact great-circle distance queries, implemented as equi-joins on grid cells."""
