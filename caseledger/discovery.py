"""Discover queries and commands by introspection, avoiding a manually maintained registry."""

import inspect
from collections.abc import Callable
from types import ModuleType


def get_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    """Return the modules' public, non-imported functions, keyed by name in definition order."""
    functions = {}
    for module in modules:
        for name, member in vars(module).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module.__name__
            )
            if not is_module_function or name.startswith("_"):
                continue
            if name in functions:
                raise ValueError(f"{name} is defined again in {module.__name__}")
            functions[name] = member
    return functions


def get_docstring_summary(function: Callable) -> str:
    """Return the first line of a function's docstring."""
    return inspect.getdoc(function).splitlines()[0]
