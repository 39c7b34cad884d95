"""Check that the documentation lists every command and query."""

from pathlib import Path

from caseledger import commands, plans
from caseledger.discovery import get_docstring_summary

ROOT = Path(__file__).parents[1]


def test_readme_lists_every_command():
    readme = (ROOT / "README.md").read_text()
    names = [name.replace("_", "-") for name in commands.catalog()]
    assert [name for name in names if f"`{name}`" not in readme] == []


def test_query_docs_list_every_query_with_docstring_summary():
    lines = (ROOT / "docs" / "queries.md").read_text().splitlines()
    expected = [
        f"| `{name}` | {get_docstring_summary(query)} |"
        for name, query in plans.catalog().items()
    ]
    assert [line for line in lines if line.startswith("| `")] == expected
