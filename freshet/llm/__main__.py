"""Entry point for ``python -m freshet.llm``, which lists or runs the corpus queries."""

from freshet.cli import build_query_parser, run_command
from freshet.llm import queries

if __name__ == "__main__":
    run_command(build_query_parser("freshet.llm", [queries]))
