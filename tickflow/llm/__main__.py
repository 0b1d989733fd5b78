"""CLI entry point. Run `python -m tickflow.llm --help` for usage."""

from tickflow.llm.cli import main

if __name__ == "__main__":
    main()
