"""CLI entry point for listing and running corpus jobs with ``python -m headrace.llm``."""

from headrace import cli, llm

if __name__ == "__main__":
    cli.main(package=llm)
