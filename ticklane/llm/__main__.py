"""Run as ``python -m ticklane.llm <command>``."""

from ticklane.cli import main
from ticklane.llm.commands import COMMANDS

if __name__ == "__main__":
    main(
        commands=COMMANDS,
        description="Prepare text for training language models with Spark.",
    )
