"""Declaring a command beside the function that carries it out."""

from collections.abc import Callable
from typing import Any, NamedTuple

Argument = tuple[str, dict[str, Any]]


class Command(NamedTuple):
    """``run`` gets the session and then each of the ``arguments`` by name."""

    name: str
    purpose: str
    arguments: tuple[Argument, ...]
    run: Callable[..., None]


def argument(flag: str, meaning: str, **settings: Any) -> Argument:
    """An argument with its help text and further ``argparse`` settings."""
    return flag, {"help": meaning, **settings}


def command(*arguments: Argument) -> Callable[[Callable[..., None]], Command]:
    """Turn a function into the command of the same name, described by its docstring."""
    return lambda run: Command(
        run.__name__.replace("_", "-"), run.__doc__, arguments, run
    )
