"""Reusable operators: payload decoders, reshapes and relational helpers."""
