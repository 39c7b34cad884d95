"""The jobs as commands: each wires a job to the folders, topics and tables that it is given.

Every public function of these modules is a command, and its parameters after the session are the
command's options. One that starts a stream returns it, and the caller waits for it.
"""

from collections.abc import Callable

from caseledger.commands import changes, documents, observations, queries, topics
from caseledger.discovery import get_public_functions


def catalog() -> dict[str, Callable]:
    """All commands by name."""
    return get_public_functions(observations, topics, changes, documents, queries)
