"""Column expressions shared by the operators (all JVM-side built-ins)."""

from tarewise.functions.patterns import contains_like, like, like_to_regex
from tarewise.functions.values import setting_int

__all__ = ["contains_like", "like", "like_to_regex", "setting_int"]
