"""Discover the built-in queries across all packages."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

PACKAGES = (
    "plans",
    "incremental",
    "quality",
    "history",
    "serving",
    "analytics",
    "streaming",
    "learning",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of every ``queries`` module by name. Each takes a session and an export folder."""
    modules = [import_module(f"orecart.{package}.queries") for package in PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
