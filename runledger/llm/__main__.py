"""CLI entry point for the corpus reports: `python -m runledger.llm --help`."""

from runledger.cli import main
from runledger.llm.reports import COMMANDS

if __name__ == "__main__":
    main(functions=COMMANDS)
