"""Marts, reports, checks, loads and analyses, as DataFrame plans."""
