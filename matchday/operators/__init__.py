"""Relational building blocks shared by the marts, reports and checks."""
