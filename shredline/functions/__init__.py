"""Column builders: JSON path lookups over variants and the value rules of the mapping."""

from shredline.functions import values, variant

__all__ = ["values", "variant"]
