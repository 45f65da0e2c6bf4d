"""Lazy query plans that build the star schema and answer its business questions."""
